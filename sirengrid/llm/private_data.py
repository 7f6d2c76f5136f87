"""Find personal data: fixed forms, and identifiers discovered by their context.

Emails, IP addresses, card and phone numbers have fixed forms and are always
found.  Other identifiers have none, but stand in telling places, such as after
``token =``.  Such places are learnt from the corpus by bootstrapping:

* candidates are code-like strings (with six digits or more, or long hexadecimal
  keys), and each has a lexical pattern, the two tokens before it;
* candidates of a known form are seeds, with score 1;
* a pattern's score is the mean score of the distinct strings that follow it,
  shrunk for patterns with few; a string's score is that of its best pattern;
* after some rounds, strings after patterns with a high score are identifiers.

The graph of patterns and strings is a Spark table, and each round is a join and
an aggregation.  Whole texts are read once, in Arrow batches.

Null and empty texts have no spans.  Repeated rows are found alike.  Offsets
count code points, ends are exclusive, and discovered spans never overlap those
of fixed forms.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table, slices, spare_name, texts_of
from sirengrid.operators.joins import freeze, join_dimension

KINDS = ("email", "ip", "card", "phone", "identifier")
ROUNDS = 3
SUPPORT = 3.0  # a pattern's score is shrunk as if so many more strings with score 0 followed it
LEAST_SCORE = 0.7

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+$")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match starts at the first digit of a run, so a long run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_CODE = re.compile(r"[A-Za-z0-9][A-Za-z0-9_./+=-]{5,}")
_TOKEN = re.compile(r"\w+|[^\w\s]")
_KEY = re.compile(r"(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,}")
_CONTEXT_CHARS = 60


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of emails, found from their @ signs: few texts have one."""
    done, at = 0, text.find("@")
    while at >= 0:
        # The local part may reach back over what earlier tries looked at, but not into a match.
        first = at
        while first > done and _LOCAL.match(text[first - 1]):
            first -= 1
        domain = _DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            yield first, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all spans with a fixed form, by start and kind."""
    spans = [("email", a, b) for a, b in emails(text)]
    if _DIGIT.search(text):
        for found in _IP.finditer(text):
            if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in found[0].split("."))):
                spans.append(("ip", *found.span()))
        for found in _CARD.finditer(text):
            digits = found[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *found.span()))
        if "+" in text:
            for found in _PHONE.finditer(text):
                if 10 <= len(_DIGIT.findall(found[0])) <= 15:
                    spans.append(("phone", *found.span()))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def code_like(text: str, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, str, str, bool]]:
    """Candidates (start, end, pattern, string, seed): strings that may be identifiers, and what precedes them."""
    if not _DIGIT.search(text):
        return
    taken = {(a, b) for _, a, b in spans}
    for found in _DIGIT_WORD.finditer(text):
        for code in _CODE.finditer(found[0]):
            string = code[0].rstrip("./=+-_")
            start, end = found.start() + code.start(), found.start() + code.start() + len(string)
            if sum(map(str.isdigit, string)) < 6 and not _KEY.fullmatch(string):
                continue
            fixed = any(a < end and start < b for a, b in taken)
            before = _TOKEN.findall(text[max(0, start - _CONTEXT_CHARS) : start].lower())
            before = [t for t in before if t not in "\"'`([{<"][-2:]
            if len(before) == 2:
                yield start, end, " ".join(before), string, fixed or bool(_KEY.fullmatch(string))


# A run without white space that has a digit; tried at its first character only.
_DIGIT_WORD = re.compile(r"(?<!\S)[^\s0-9]*[0-9]\S*")

_SPAN = "struct<start:int,kind:int,end:int>"
_CANDIDATE = "struct<start:int,end:int,pattern:string,string:string,seed:boolean,fixed:boolean>"


def read_texts(texts: DataFrame) -> DataFrame:
    """(``id``, ``spans``, ``candidates``) for each row of (``id``, ``text``)."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans, candidates = [], []
            for text in texts_of(batch, "text"):
                own = fixed_forms(text)
                spans.append([{"start": a, "kind": KINDS.index(k), "end": b} for k, a, b in own])
                candidates.append(
                    [
                        {
                            "start": a, "end": b, "pattern": p, "string": s, "seed": seed,
                            "fixed": any(x < b and a < y for _, x, y in own),
                        }
                        for a, b, p, s, seed in code_like(text, own)
                    ]
                )
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(spans, _SPANS), pa.array(candidates, _CANDIDATES)],
                ["id", "spans", "candidates"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(find, f"id {kind}, spans array<{_SPAN}>, candidates array<{_CANDIDATE}>")


_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())]))
_CANDIDATES = pa.list_(
    pa.struct(
        [("start", pa.int32()), ("end", pa.int32()), ("pattern", pa.string()), ("string", pa.string()),
         ("seed", pa.bool_()), ("fixed", pa.bool_())]
    )
)


def telling_patterns(candidates: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Patterns with a high score, from rows of (``pattern``, ``string``, ``seed``)."""
    edges = freeze(
        candidates.groupBy("pattern", F.xxhash64("string").alias("string")).agg(F.max("seed").cast("double").alias("seed"))
    )
    strings = edges.withColumnRenamed("seed", "score")
    for _ in range(rounds):
        patterns = strings.groupBy("pattern").agg((F.sum("score") / (F.count("score") + SUPPORT)).alias("mean"))
        best = edges.join(patterns, "pattern").groupBy("string").agg(F.max("mean").alias("best"))
        strings = freeze(
            edges.join(best, "string").select("pattern", "string", F.greatest("seed", "best").alias("score"))
        )
    patterns = strings.groupBy("pattern").agg((F.sum("score") / (F.count("score") + SUPPORT)).alias("mean"))
    return patterns.where(F.col("mean") >= LEAST_SCORE).select("pattern")


def find_private_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fixed`` spans, and ``spans`` with the discovered ones, both by start.

    A span is (start, kind, end), its kind a place in ``KINDS``.
    """
    found = freeze(read_texts(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))))
    candidates = found.select("id", F.inline("candidates"))
    patterns = freeze(telling_patterns(candidates))
    discovered = (
        join_dimension(candidates.where("not fixed"), patterns, ["pattern"], "inner")
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", F.lit(KINDS.index("identifier")).alias("kind"), "end")).alias("more"))
    )
    return found.join(discovered, "id", "left").select(
        F.col("id").alias(id_column),
        F.col("spans").alias("fixed"),
        F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast(f"array<{_SPAN}>")))).alias("spans"),
    )


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def mask_private_data(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle brackets, and ``n_chars`` to match.

    Equal texts have equal spans, so these are looked up by the text: ids may be null or repeated.
    """
    key, own = (spare_name(docs, name) for name in ("_digest", "_spans"))
    keyed = docs.withColumn(key, F.md5(F.col("text").cast("binary")))
    spans = find_private_data(keyed, key).where(F.size("spans") > 0).groupBy(key).agg(F.first("spans").alias(own))
    marked = join_dimension(keyed, freeze(spans), [key])
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def replace(done: Column, span: Column) -> Column:
        """Keep the text since the last span; a span that starts within the last one adds nothing before its end."""
        kept = F.substr(F.col("text"), done["at"] + 1, F.greatest(span["start"] - done["at"], F.lit(0)))
        parts = F.when(span["start"] >= done["at"], F.concat(done["parts"], F.array(kept, F.get(names, span["kind"]))))
        return F.struct(
            F.greatest(done["at"], span["end"]).alias("at"), F.coalesce(parts, done["parts"]).alias("parts")
        )

    def finish(done: Column) -> Column:
        return F.concat(F.array_join(done["parts"], ""), F.substr(F.col("text"), done["at"] + 1))

    masked = F.when(F.col(own).isNull(), F.col("text")).otherwise(F.aggregate(own, start, replace, finish))
    replaced = marked.withColumn("text", masked)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        replaced = replaced.withColumn("n_chars", F.when(F.col(own).isNull(), F.col("n_chars")).otherwise(length))
    return replaced.select(docs.columns)


def private_data_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data in every document."""
    count = lambda kind: F.size(F.filter("fixed", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return find_private_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:4]),
        F.sha2(listed(F.col("fixed")).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
