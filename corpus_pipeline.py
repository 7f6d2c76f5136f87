"""From raw documents to token ids: the stages of a corpus for training a language model.

Each stage takes the rows that the one before it kept, and ``run`` stores its
result as Parquet before the next one reads it, so a lost executor never sets the
job back by more than one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sirengrid.llm import byte_bpe, near_duplicates, private_data, quality_rules, source_mixing
from sirengrid.llm.batches import read_table, spare_name
from sirengrid.operators.joins import freeze, join_dimension
from sirengrid.workspace import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trusted = quality_rules.trusted_documents(read_table(spark, data_dir, "labels"))
    return quality_rules.judge_documents(docs, trusted).where("quality.kept").select(docs.columns)


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """Store ``docs`` with a number for each row, as ids may be null or repeated; also return the number's column."""
    row = spare_name(docs, "_row")
    return freeze(docs.withColumn(row, F.monotonically_increasing_id())), row


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each class of near duplicates."""
    rows, row = numbered(docs)
    classes = near_duplicates.near_duplicate_classes(rows, row)
    kept = freeze(classes.where(F.col(row) == F.col("class_id")).select(row))
    return join_dimension(rows, kept, [row], "inner").select(docs.columns)


def mask_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return private_data.mask_private_data(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target shares."""
    rows, row = numbered(docs)
    sizes = rows.select(F.col(row).alias("doc_id"), "source", "text")
    count = spare_name(rows, "copies")
    copies = freeze(source_mixing.mix_sources(sizes).where("copies > 0").select(F.col("doc_id").alias(row), F.col("copies").alias(count)))
    repeated = join_dimension(rows, copies, [row], "inner")
    return repeated.withColumn(count, F.explode(F.sequence(F.lit(1), F.col(count).cast("int")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids and character offsets of every document in the mix."""
    return byte_bpe.encode_texts(docs, byte_bpe.default_rank_file())


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_private),
    ("source mix", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result stays in a new folder next to the checkpoints."""
    folder = f"{checkpoint_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
