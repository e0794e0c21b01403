"""From raw documents to token ids: reject poor documents, keep one of each
group of near duplicates, mix the sources to their weights, and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brook.llm.bpe_encode import encode
from brook.llm.mixing import repeated
from brook.llm.near_duplicates import one_of_each
from brook.llm.document_quality import accepted
from brook.llm.rows import small_batches, tokenizer_file
from brook.session import work_dir


def encoded(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The ids of every document's whole text."""
    small_batches(spark)
    return encode(documents, tokenizer_file("byte_bpe_50k.json"))


#: Each takes (spark, documents, folder of the tables) and returns a DataFrame,
#: which is written and read again as the documents of the next.
STAGES = [
    ("quality classifier", accepted),
    ("near duplicates", one_of_each),
    ("mixing sources", repeated),
    ("BPE encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` table of `data_dir`."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = f"{work_dir(spark, 'corpus')}/{name.replace(' ', '_')}"
        stage(spark, documents, data_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
