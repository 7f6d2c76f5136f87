"""Small helpers for Python code that works on Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 4_000_000


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``limit`` bytes of ``column``.

    A batch may hold thousands of long texts; a slice bounds what the Python
    objects made from them take.  No text is cut: a longer one is a slice alone.
    """
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths + 64) // limit
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows] if batch.num_rows else []
        for start, end in zip(starts, starts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column's texts; a null is an empty text."""
    return pc.fill_null(batch.column(column), "").to_pylist()


def spare_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    while name.lower() in map(str.lower, df.columns):
        name = f"_{name}"
    return name


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def training_rows(labels: DataFrame, label: str) -> DataFrame:
    """Labelled rows that a model may learn from; a fifth, chosen by id, is held out."""
    return labels.where(~held_out(F.col("doc_id")) & F.col(label).isNotNull())


def held_out(doc_id):
    """Whether a document's label is kept for measuring accuracy only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))
