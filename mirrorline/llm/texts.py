"""What the text operators share: reading tables and handing whole texts to Python in batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mirrorline.session import new_run_dir
from mirrorline.sources import read_parquet_table

DEFAULT_BATCH_ROWS = "10000"
TEXT_BATCH_ROWS = "512"
CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table, read in Arrow batches that suit whole texts."""
    use_text_batches(spark)
    return read_parquet_table(spark, folder, "documents")


def use_text_batches(spark: SparkSession) -> None:
    """Let Arrow batches hold 512 rows, unless the session already has a choice of its own.

    Spark bounds a batch by rows, not bytes, and 10,000 whole texts can exceed a worker's memory.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(key) == DEFAULT_BATCH_ROWS:
        spark.conf.set(key, TEXT_BATCH_ROWS)


def strings(column: pa.Array) -> list[str]:
    """The column's texts, with null read as empty."""
    return [t or "" for t in column.to_pylist()]


def is_held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a document belongs to the share kept away from training: crc32 of its id, as text, modulo ``parts``."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` whole texts for each value of ``label`` (``text``, ``label``), to fit a model on the driver.

    ``labels`` holds ``doc_id`` and ``label``; rows with a null in either are ignored. Which documents
    are taken depends on a hash of their ids only. The ids are chosen first, so no text is sorted.
    """
    labels = labels.select("doc_id", F.col(label).alias("label")).dropna().dropDuplicates(["doc_id"])
    order = Window.partitionBy("label").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows)
    return docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").select("text", "label")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared folder and read back: computed once, and safe when executors are lost.

    What was shuffled to compute it is no longer needed then, so Spark is told to remove those files at once.
    """
    spark, path = df.sparkSession, new_run_dir(df.sparkSession, job)
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before or "false")
    return spark.read.parquet(path)
