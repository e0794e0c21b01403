"""Landing folders read as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BYTES_PER_BATCH = 64 << 30


def file_stream(spark: SparkSession, path: str, schema: str,
                fmt: str = "parquet", files_per_batch: int | None = None,
                bytes_per_batch: int = BYTES_PER_BATCH,
                **options: str) -> DataFrame:
    """A folder of files read as a stream with a declared schema.

    Each micro-batch takes new files of up to `bytes_per_batch`, one file at
    the least, so a backlog is worked off in steps of predictable size whatever
    the size of its files.  `files_per_batch` bounds their number instead.
    Files are taken in modification-time order.
    """
    bound = (("maxBytesPerTrigger", bytes_per_batch) if files_per_batch is None
             else ("maxFilesPerTrigger", files_per_batch))
    reader = spark.readStream.format(fmt).schema(schema).option(*bound)
    if _is_file(spark, path):
        # A single landed file: stream its folder, restricted to that name.
        path, name = path.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
