"""Streaming sinks that survive restarts.

`file_sink` appends with Spark's own commit log: a restarted query neither
loses nor repeats files.  `KeyedTable` holds one current row per key on plain
Parquet files, for jobs that write more than one table from a micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from brook.operators.ranking import keep_first, top_k


def file_sink(df: DataFrame, path: str, checkpoint: str,
              partition_by: Sequence[str] = (), trigger_once: bool = True):
    """Start appending `df` to Parquet files under `path`."""
    w = (df.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        w = w.partitionBy(*partition_by)
    if trigger_once:
        w = w.trigger(availableNow=True)
    return w.start()


def run_to_end(query) -> None:
    """Wait for an available-now query and raise its error, if any."""
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def top_k_sink(closed: DataFrame, order_by: Sequence[Column], k: int, path: str,
               checkpoint: str, window_cols: Sequence[str] = ("window_start",),
               available_now: bool = True):
    """Append the best `k` rows of each window of a stream to the table at `path`.

    `closed` comes from a windowed aggregation in append mode, which gives all rows of
    a window in the micro-batch that closes it, so each is ranked once.  Read the table
    with `read_top_k`: a batch that ran twice left the same rows twice."""

    def write(batch: DataFrame, batch_id: int) -> None:
        top_k(batch, list(window_cols), list(order_by), k).write.mode("append").parquet(path)

    query = closed.writeStream.outputMode("append").foreachBatch(write).option(
        "checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()


def read_top_k(spark: SparkSession, path: str,
               window_cols: Sequence[str] = ("window_start",)) -> DataFrame:
    """The ranked rows that `top_k_sink` wrote."""
    return spark.read.parquet(path).dropDuplicates([*window_cols, "rank"])


class KeyedTable:
    """One current row per key, on Parquet files that Spark only appends to.

    Rows carry the number of the micro-batch that wrote them.  Readers take, per key,
    the first row in `order`, by default that of the newest batch.  A batch that runs
    again after a failure appends the same rows again, which changes nothing; so all
    batches of a table come from one checkpoint.

    Rows lie in folders by a hash of the column `lookup`, so that `find` reads only the
    folders of what it looks for, or by the column `part`.  Either must have the same
    value in all rows of a key.
    """

    #: Folders by hash.
    BUCKETS = 16
    #: Parts that a batch's rows of one folder are written in, so that no task
    #: writes all rows of a frequent value.
    SHARES = 4

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], schema: str,
                 order: Sequence[str | Column] = (), lookup: str | None = None,
                 part: str | None = None):
        self.spark, self.path, self.keys, self.schema = spark, path, list(keys), schema
        self.fields = StructType.fromDDL(schema).fields
        self.order = list(order) or [F.desc("batch")]
        self.lookup, self.part = lookup or self.keys[0], part
        self.folder = part or "bucket"
        self.stored = f"{schema}, batch bigint" + ("" if part else ", bucket int")
        spark.createDataFrame([], self.stored).write.mode("ignore").partitionBy(
            self.folder).parquet(path)

    def _bucket(self) -> Column:
        kind = next(f.dataType for f in self.fields if f.name == self.lookup)
        return F.pmod(F.hash(F.col(self.lookup).cast(kind)), F.lit(self.BUCKETS))

    def _current(self, only: Column | None) -> DataFrame:
        rows = self.spark.read.schema(self.stored).parquet(self.path)
        return keep_first(rows if only is None else rows.where(only), self.keys, self.order)

    def read(self, only: Column | None = None) -> DataFrame:
        """The current rows.  `only` is a condition on the stored rows, including their
        `batch`, that comes before the choice of a key's row."""
        return self._current(only).select(*[f.name for f in self.fields])

    def find(self, wanted: DataFrame) -> DataFrame:
        """The current rows whose `lookup` value is in `wanted`."""
        values = wanted.select(self.lookup).distinct()
        # At most one number for each folder.
        spots = [row[0] for row in values.select(self._bucket()).distinct().collect()]
        return self.read(F.col("bucket").isin(spots)).join(values, self.lookup, "left_semi")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a micro-batch."""
        self._write(rows.withColumn("batch", F.lit(batch_id)), self.path)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.fields],
                           F.col("batch").cast("long"))
        if not self.part:
            share = F.pmod(F.xxhash64(*self.keys), F.lit(self.SHARES))
            rows = rows.withColumn("bucket", self._bucket()).repartition("bucket", share)
        rows.write.mode("append").partitionBy(self.folder).parquet(path)

    def rewrite(self, path: str, keep: Callable[[DataFrame], DataFrame] = lambda rows: rows
                ) -> KeyedTable:
        """Write the current rows, or what `keep` leaves of them, as a table in a new
        folder, which is then read faster.  The stream must stand still meanwhile, and
        can go on there from its checkpoint.  The old folder stays."""
        self._write(keep(self._current(None)), path)
        return KeyedTable(self.spark, path, self.keys, self.schema, self.order, self.lookup,
                          self.part)


def upsert_sink(df: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Start writing `df` to a table that keeps one row per key, by the table's order."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch", F.lit(batch_id))
        table.append(keep_first(rows, table.keys, table.order), batch_id)

    query = df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (query.trigger(availableNow=True) if available_now else query).start()
