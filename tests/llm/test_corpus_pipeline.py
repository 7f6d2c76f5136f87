"""Each stage of the corpus pipeline on a few documents made up for the tests, with null and repeated ids."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sirengrid.llm import byte_bpe

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, copies string, _spans string"


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["ba", "ko", "li", "mu"]) + rng.choice(["nd", "rt", "ss", "lk", "ppe"]) + str(rng.randint(0, 99)) for _ in range(words))


@pytest.fixture()
def docs(spark):
    texts = [prose(k) for k in range(30)] + [prose(3), prose(4) + " end", "too short", None, prose(40) + " mail a.b@example.org now"]
    ids = [None if k in (3, 7) else 5 if k == 6 else k for k in range(len(texts))]
    return spark.createDataFrame([(i, t, "en", "ab"[i is None], len(t or ""), "x", "y") for i, t in zip(ids, texts)], COLUMNS)


def texts_of(rows) -> list[str]:
    return sorted(r.text for r in rows.collect())


def test_quality_rules_drop_short_texts(spark, docs, tmp_path):
    labels = spark.createDataFrame([(k, 1, 0) for k in range(30)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.keep_good(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and kept.where("n_chars < 50").count() == 0 and kept.count() >= 30


def test_one_of_each_class_stays(spark, docs):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    own = texts_of(kept.where("n_chars > 50"))
    assert len(own) == 31 and set(own) | {prose(4) + " end"} >= {prose(k) for k in range(30) if k != 4}


def test_private_data_is_masked_without_an_id(spark, docs):
    nameless = docs.selectExpr("cast(null as long) as doc_id", *docs.columns[1:])
    masked = corpus_pipeline.mask_private(spark, nameless, "")
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert texts_of(masked.where("text LIKE '%mail%'")) == [prose(40) + " mail <email> now"]


def test_mix_repeats_whole_rows(spark, docs):
    mixed = corpus_pipeline.mix(spark, docs, "")
    assert mixed.columns == docs.columns and mixed.where("doc_id IS NULL").count() > 0
    assert {r.text for r in mixed.collect()} <= {r.text for r in docs.collect()}


def test_tokens_decode_to_the_texts(spark, docs):
    ranks = byte_bpe.default_rank_file()
    decoded = byte_bpe.decode_ids(corpus_pipeline.encode(spark, docs, ""), ranks).collect()
    assert sorted(bytes(r.decoded).decode() for r in decoded) == sorted(r.text or "" for r in docs.collect())
