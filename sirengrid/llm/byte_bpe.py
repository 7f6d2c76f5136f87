"""Encode whole texts with a byte-level BPE vocabulary, and decode them again.

The vocabulary comes as a rank file (one base64 token and its rank per line).
The split pattern cuts a text into pieces (mostly words) that never share a
token.  The ``tokenizers`` library encodes pieces that are new, a limited number at a
time; pieces seen before come from a bounded cache.  The library's
byte-level model works on printable stand-ins for the 256 byte values, so this
module also maps token bytes to character offsets and, for decoding, the
stand-ins back to bytes.  A character that is split over several tokens counts
as part of each of them, and its bytes meet again when the tokens are joined.

Null and empty texts encode to no tokens and decode to no bytes.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from sirengrid.llm.batches import read_table, slices, texts_of

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Unicode's White_Space characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# The vocabulary's split pattern: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{_SPACE}\p{{L}}\p{{N}}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+"
)

CACHED_PIECES = 60_000
# Pieces looked up at a time, and new ones encoded at a time: the library's results are much larger than the ids.
LOOKED_UP, ENCODED = 20_000, 1_000


def read_ranks(path: str) -> bytes:
    """The rank file's content, read where the job is planned; it is as large as the vocabulary."""
    with open(path, "rb") as file:
        return file.read()


def stand_ins() -> list[str]:
    """The printable character that stands for each byte value in a byte-level model.

    Printable Latin-1 bytes stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class ByteBpe:
    """One vocabulary: the bytes of each token, and a tokenizer, built when first used."""

    def __init__(self, rank_file: bytes):
        ranks = {}
        for line in rank_file.splitlines():
            if line:
                token, rank = line.split()
                ranks[base64.b64decode(token)] = int(rank)
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self.lengths = np.array([len(t) for t in self.token_bytes], dtype=np.int64)
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.cache: dict[str, list[int]] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        ranks = {token: rank for rank, token in enumerate(self.token_bytes) if token}
        signs = dict(enumerate(stand_ins()))
        shown = {token: token.decode("latin-1").translate(signs) for token in ranks}
        merges = []
        for token in self.token_bytes:
            # A pair may merge wherever both halves are tokens; the joint token's rank decides when.
            halves = [(token[:k], token[k:]) for k in range(1, len(token))]
            known = [(ranks[a], ranks[b], a, b) for a, b in halves if a in ranks and b in ranks]
            merges += [(shown[a], shown[b]) for _, _, a, b in sorted(known)]
        tokenizer = Tokenizer(
            models.BPE({shown[t]: r for t, r in ranks.items()}, merges, ignore_merges=True)
        )
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        return tokenizer

    def _ids(self, pieces: list[str]) -> Iterator[int]:
        """The ids of up to ``LOOKED_UP`` pieces.  They all fit into the cache."""
        new = set(pieces).difference(self.cache)
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = set(pieces)
        new = list(new)
        for start in range(0, len(new), ENCODED):
            part = new[start : start + ENCODED]
            self.cache.update(zip(part, [e.ids for e in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]))
        return chain.from_iterable(map(self.cache.__getitem__, pieces))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        found = []
        for text in texts:
            pieces = self.split(text)
            runs = [np.array(list(self._ids(pieces[k : k + LOOKED_UP])), np.int32) for k in range(0, len(pieces), LOOKED_UP)]
            found.append(runs[0] if len(runs) == 1 else np.concatenate([np.empty(0, np.int32), *runs]))
        return found

    def offsets(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First character and end (exclusive) of each token in ``text``."""
        raw = np.frombuffer(text.encode(), dtype=np.uint8)
        if not len(ids):
            return np.empty(0, np.int32), np.empty(0, np.int32)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self.lengths[ids])
        starts = ends - self.lengths[ids]
        return character[starts].astype(np.int32), (character[ends - 1] + 1).astype(np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join([self.token_bytes[i] for i in ids.tolist()])


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> ByteBpe:
    """The vocabulary, built once per Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ByteBpe(rank_file)


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *rows]))


def encode_texts(docs: DataFrame, rank_file: bytes, id_column: str = "doc_id", text_column: str = "text", offsets: bool = True) -> DataFrame:
    """One row per document: its id, ``input_ids`` and, with ``offsets``, the
    first character and the end of each token (``token_start``, ``token_end``)."""
    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    names = [id_column, "input_ids", *(["token_start", "token_end"] if offsets else [])]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(rank_file)
        for batch in slices(batches, "text"):
            texts = texts_of(batch, "text")
            ids = bpe.encode(texts)
            columns = [batch.column("id"), _lists(ids)]
            if offsets:
                spans = [bpe.offsets(text, own) for text, own in zip(texts, ids)]
                columns += [_lists([s for s, _ in spans]), _lists([e for _, e in spans])]
            yield pa.RecordBatch.from_arrays(columns, names)

    lists = "".join(f", {name} array<int>" for name in names[1:])
    return plain.mapInArrow(encode, f"`{id_column}` {plain.schema['id'].dataType.simpleString()}{lists}")


def decode_ids(tokens: DataFrame, rank_file: bytes) -> DataFrame:
    """Add ``decoded``: the bytes that ``input_ids`` stand for, split characters joined again."""

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = vocabulary(rank_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                ids = part.column("input_ids")
                flat, ends = ids.flatten().to_numpy(), np.cumsum([0, *ids.value_lengths().to_pylist()])
                decoded = [bpe.decode(flat[a:b]) for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(decoded, pa.binary())], [*part.schema.names, "decoded"]
                )

    return tokens.mapInArrow(decode, tokens.drop("decoded").schema.add("decoded", "binary"))


def default_rank_file(tokenizer_dir: str | None = None) -> bytes:
    return read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and decoded bytes."""
    ranks = default_rank_file(tokenizer_dir)
    tokens = encode_texts(read_table(spark, data_dir, "documents"), ranks, offsets=False)
    return decode_ids(tokens, ranks).select(
        "doc_id",
        F.size("input_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("input_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
