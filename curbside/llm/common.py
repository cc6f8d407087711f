"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.session import checkpoint_root

FOLDS = 4
HELD_OUT_FOLD = 2


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def is_held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT_FOLD, F.lit(False))


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that a lost
    executor or a second use never computes it again."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_width(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_of(batches: Iterable[pa.RecordBatch], step: int = 512) -> Iterator[list[list]]:
    """Columns of Python values for ``step`` rows at a time, which bounds the
    memory that one batch of long texts takes."""
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield [column.to_pylist() for column in batch.slice(start, step).columns]
