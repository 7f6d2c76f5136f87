"""Rules that drop poor documents: base counts, and a likelihood ratio of n-grams.

The base rules count words, symbols, repeated lines and repeated three-word
windows.  The likelihood ratio compares two multinomials over hashed words and
word pairs: one of trusted documents, one of the whole corpus.  A document's
score is the mean log ratio of its n-grams, so long and short documents compare;
it is kept if the score reaches a fixed threshold.  N-grams too rare to judge pull
the score towards 0, as the trusted counts start from the corpus's own shares.

Everything is a Spark expression.  Words stay in arrays within their row; only
counts per hash bucket are shuffled.

Null and empty texts have no words, and fail.  Without trusted documents every
score is 0, and only the base rules decide.  Repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.llm.batches import read_table, spare_name
from sirengrid.operators.joins import freeze, join_dimension

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
LEAST_WORDS = 50
MOST_REPEATED = 0.5
BUCKETS = 1 << 14
PRIOR_COUNT = 20.0  # n-grams per bucket, on average, that trusted counts start from
LEAST_RATIO = -0.05


def words_of(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(F.array().cast("array<string>"))


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def repeated_words(hashes: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = _with(
            placed,
            lambda p: F.filter(
                p, lambda x, k: (F.get(p, k - 1)["w"] == x["w"]) | F.coalesce(F.get(p, k + 1)["w"] == x["w"], F.lit(False))
            ),
        )
        places = F.sort_array(F.transform(twice, lambda x: x["i"]))
        # A window adds three words, less those that the window before it has.
        return _with(
            places,
            lambda p: F.aggregate(
                F.transform(p, lambda i, k: F.least(F.lit(3), F.coalesce(i - F.get(p, k - 1), F.lit(3)))),
                F.lit(0),
                lambda total, new: total + new,
            ),
        )

    windows = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)),
    )
    return _with(
        windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(F.lit(0))
    )


def ngram_buckets(hashes: Column, buckets: int) -> Column:
    """The bucket of every word and every pair of neighbours, as numbers from 0."""
    pairs = F.transform(
        F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1))
    )
    return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def log_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """One row with ``ratios``: each bucket's log of its share among trusted documents over its share in the corpus.

    ``trusted`` may hold any number of ids, each once.
    """
    marked = join_dimension(docs.select("doc_id", "text"), freeze(trusted.withColumn("good", F.lit(1))), ["doc_id"])
    hashes = F.transform(words_of(F.col("text")), lambda w: F.xxhash64(w))
    grams = _with(hashes, lambda h: ngram_buckets(h, buckets))
    found = marked.select(F.col("good"), F.explode(grams).alias("bucket"))
    counts = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.count("good").alias("good"))
    sums = F.struct(F.sum("n").alias("n"), F.sum("good").alias("good"))
    listed = counts.agg(sums.alias("all"), F.collect_list(F.struct("bucket", "n", "good")).alias("counts"))
    prior = PRIOR_COUNT * buckets

    def ratio(c: Column) -> Column:
        share = c["n"] / F.col("all.n")
        return F.log((c["good"] + prior * share) / (F.col("all.good") + prior) / share)

    # Every bucket starts at 0, for those that no document has.
    every = F.transform(F.sequence(F.lit(0), F.lit(buckets - 1)), lambda b: F.struct(b.alias("bucket"), F.lit(0.0).alias("r")))
    known = F.transform("counts", lambda c: F.struct(c["bucket"].alias("bucket"), ratio(c).alias("r")))
    lacking = F.array_except(F.transform(every, lambda e: e["bucket"]), F.transform("counts", lambda c: c["bucket"]))
    empty = F.transform(lacking, lambda b: F.struct(b.alias("bucket"), F.lit(0.0).alias("r")))
    return listed.select(F.transform(F.sort_array(F.concat(known, empty)), lambda e: e["r"]).alias("ratios"))


def judge_documents(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS, least_ratio: float = LEAST_RATIO) -> DataFrame:
    """All columns of ``docs``, and a struct ``quality`` of counts, score and verdicts, which replaces a column of that name."""
    docs = docs.drop("quality")
    inner = {name: spare_name(docs, name) for name in ("_ratios", "_words", "_symbols", "_lines")}
    ratios = log_ratios(docs, trusted, buckets).scalar()
    text = F.coalesce(F.col("text"), F.lit(""))

    def lines(text: Column) -> Column:
        return F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(SPACES))) > 0)

    def ratio(hashes: Column) -> Column:
        grams = ngram_buckets(hashes, buckets)
        total = F.aggregate(grams, F.lit(0.0), lambda sum_, b: sum_ + F.get(F.col(inner["_ratios"]), b))
        return F.when(F.size(hashes) > 0, total / (2 * F.size(hashes) - 1)).otherwise(F.lit(0.0))

    def counts(words: Column) -> Column:
        return _with(
            F.transform(words, lambda w: F.xxhash64(w)),
            lambda hashes: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                repeated_words(hashes).cast("long").alias("n_repeat_words"),
                ratio(hashes).alias("log_ratio"),
            ),
        )

    counted = (
        docs.withColumn(inner["_ratios"], ratios)
        .withColumn(inner["_words"], _with(words_of(text), counts))
        .withColumn(inner["_symbols"], F.regexp_count(text, F.lit(SYMBOLS)).cast("long"))
        .withColumn(inner["_lines"], _with(lines(text), lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"))
    )
    words = F.col(inner["_words"])
    n, repeated = words["n_words"], words["n_repeat_words"]
    failed = (n < LEAST_WORDS) | (repeated > MOST_REPEATED * n)
    quality = F.struct(
        n.alias("n_words"),
        words["word_chars"].alias("word_chars"),
        F.col(inner["_symbols"]).alias("n_symbols"),
        F.col(inner["_lines"]).alias("n_dup_lines"),
        repeated.alias("n_repeat_words"),
        failed.alias("base_failed"),
        (~failed & (words["log_ratio"] >= least_ratio)).alias("kept"),
        words["log_ratio"].alias("log_ratio"),
    )
    # A filter on the verdict can't move below ``inline``, where it would count every text anew for each field it reads.
    return counted.select(*docs.columns, F.inline(F.array(F.struct(quality.alias("quality")))))


def trusted_documents(labels: DataFrame) -> DataFrame:
    """The ids of all documents labelled as good."""
    return labels.where("quality = 1").select("doc_id").distinct()


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    trusted = trusted_documents(read_table(spark, data_dir, "labels"))
    return judge_documents(read_table(spark, data_dir, "documents"), trusted).select("doc_id", "quality.*")
