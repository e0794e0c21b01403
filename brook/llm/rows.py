"""Small helpers shared by the text operators: numbered rows, and Arrow batches
for Python."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brook.session import work_dir

#: A number that no other row has.
ROW = "_row"
#: Text bytes taken up at a time, so that a worker's memory does not depend on
#: how long the texts of one Arrow batch are.
SLICE_BYTES = 4_000_000


def numbered(df: DataFrame) -> DataFrame:
    """`df` with a unique number for each row in column `_row`, written once so
    that later steps see the same numbers.  Rows can so be told apart that have
    no key or share one."""
    path = f"{work_dir(df.sparkSession, 'rows')}/numbered"
    df.withColumn(ROW, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def small_batches(spark: SparkSession) -> None:
    """Hand Python no more text at a time than it takes up in one slice, for the rest
    of the session.  Without this a batch has ten thousand texts, which lie in memory
    on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(SLICE_BYTES))


def slices(batches: Iterator[pa.RecordBatch], text: int = 1,
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose column `text` has about `limit`
    bytes; a single longer value gets a slice of its own."""
    for batch in batches:
        start = size = 0
        column = batch.column(text)
        for row in range(batch.num_rows):
            value = column[row]
            size += value.as_buffer().size if value.is_valid else 0
            if size >= limit:
                yield batch.slice(start, row + 1 - start)
                start, size = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: int = 1) -> list[str]:
    """The texts of a column; null counts as empty."""
    return [value or "" for value in batch.column(column).to_pylist()]


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
