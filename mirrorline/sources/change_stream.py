"""Change records as a batch or a stream, from Parquet files or from Kafka.

Both forms deliver the columns of Spark's Kafka source that the decoder uses: ``key``, ``value``,
``topic``, ``partition``, ``offset`` and ``timestamp``. Several topics feed one table: Kafka takes a
comma-separated ``subscribe`` list, and file sources are unioned by name.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from mirrorline.spec import CHANGE_RECORD_SCHEMA
from mirrorline.sources.tables import table_path

# Options that make a Kafka source read every committed record from the start of each topic.
KAFKA_DEFAULTS = {
    "startingOffsets": "earliest",
    "kafka.isolation.level": "read_committed",
    "failOnDataLoss": "true",
}


def read_change_records(
    spark: SparkSession, folder: str, name: str = "change_records", min_partitions: int | None = None
) -> DataFrame:
    """Change records stored as Parquet, as a batch DataFrame.

    Parsing JSON is the costly step of every job over change records, and a Parquet scan splits
    no finer than its row groups. When the scan yields fewer partitions than ``min_partitions``
    (the session's default parallelism), the records are spread over that many partitions
    first. Large inputs split into far more partitions than there are cores and are read as
    they are.
    """
    records = spark.read.schema(CHANGE_RECORD_SCHEMA).parquet(table_path(folder, name))
    wanted = min_partitions or spark.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() < wanted:
        records = records.repartition(wanted)
    return records


def stream_path(path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob.

    The file stream source lists a folder, or a glob; a plain file path is written as the
    one-alternative glob ``{name}`` in its folder.
    """
    if os.path.isfile(path):
        head, tail = os.path.split(path)
        return f"{head}/{{{tail}}}"
    return path


def read_change_stream(
    spark: SparkSession,
    source_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    paths: Sequence[str] = (),
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Change records as a streaming DataFrame.

    ``source_format="kafka"`` subscribes to ``options["subscribe"]`` (comma-separated topics) from
    the earliest offset, reading committed records only, with topic partitions split into at
    least the session's default parallelism; bound micro-batches with ``maxOffsetsPerTrigger``.
    It needs the Kafka connector on the classpath and is not exercised by the tests here.
    ``"parquet"`` streams the files under each of ``paths`` (new files are picked up as they
    land) and unions them by name.
    """
    if source_format == "kafka":
        # A topic has few partitions; splitting their offset ranges lets every core parse JSON.
        split = {"minPartitions": str(spark.sparkContext.defaultParallelism)}
        opts = {**KAFKA_DEFAULTS, **split, **(options or {})}
        reader = spark.readStream.format("kafka")
        for k, v in opts.items():
            reader = reader.option(k, v)
        return reader.load()
    if not paths:
        raise ValueError("a file change stream needs at least one path")
    streams = []
    for p in paths:
        reader = spark.readStream.schema(CHANGE_RECORD_SCHEMA)
        for k, v in (options or {}).items():
            reader = reader.option(k, v)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        streams.append(reader.format(source_format).load(stream_path(p)))
    out = streams[0]
    for s in streams[1:]:
        out = out.unionByName(s)
    return out
