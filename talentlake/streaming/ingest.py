"""Incremental intake: process only pages landed since the last run.

Fetched pages land as Parquet files in an inbox folder. A file stream over the inbox
hands each micro-batch to `foreachBatch`, which

1. adds the batch's pages to the arrivals table, each with the inbox file it came from,
   but for those of files that are there already, and
2. rebuilds, with `refresh_days`, every run date that has a page in the batch, from
   all arrivals of that date so far. A late page rebuilds its own run date.

The stream's checkpoint records which inbox files are done, so a stopped job resumes
where it stopped. As the arrivals know their files, a replayed batch, or a job that starts
over with a new checkpoint, loses no page and counts none twice. With `availableNow` the job drains the inbox and ends, which suits
a daily schedule; without it, it keeps running on a processing-time trigger.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from talentlake.operators.joins import broadcast_within
from talentlake.plans.daily import refresh_days
from talentlake.schemas import RAW_PAGE_COLUMNS, RAW_PAGES
from talentlake.sources import lake

ARRIVALS = "bronze/arrivals"


_ARRIVAL_SCHEMA = StructType([*(f for f in RAW_PAGES if f.name != "dt"), StructField("file", StringType()),
                              RAW_PAGES["dt"], StructField("batch", StringType())])


def arrivals(spark: SparkSession, lake_root: str, days=None) -> DataFrame:
    """Every page that has arrived through the stream, with its inbox file, narrowed to run dates."""
    return lake.read_partitions(spark, posixpath.join(lake_root, ARRIVALS), "parquet", _ARRIVAL_SCHEMA,
                                ["dt", "batch"], days)


def add_arrivals(pages: DataFrame, lake_root: str, days: list) -> None:
    """Store the pages of these run dates, but for those of files that have been stored before.

    `pages` have the column `file`. Every run date is added as a whole or not at all, in a
    folder of its own, so what a stopped run leaves is completed by the next.
    """
    spark = pages.sparkSession
    # One row for each run date and file; counted, so that no markup is shuffled for it.
    stored = broadcast_within(arrivals(spark, lake_root, days).select("dt", "file").distinct())
    lake.replace_partitions(
        pages.join(stored, ["dt", "file"], "left_anti").withColumn("batch", F.lit(uuid.uuid4().hex)).select(
            *_ARRIVAL_SCHEMA.names), posixpath.join(lake_root, ARRIVALS), "parquet", ["dt", "batch"])


def ingest_new_pages(spark: SparkSession, inbox: str, boards: DataFrame, lake_root: str,
                     checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                     processing_time: str = "1 minute"):
    """Run the incremental intake over `inbox`; returns the finished (or running) query.

    All files that wait are taken at once, so each run date is rebuilt once however many
    files it arrived in; `files_per_batch` limits how many.
    """
    reader = spark.readStream.schema(RAW_PAGES)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(inbox).select(*RAW_PAGE_COLUMNS, F.col("_metadata.file_path").alias("file"))

    def each_batch(batch: DataFrame, _batch_id: int) -> None:
        touched = [r.dt for r in batch.select("dt").distinct().collect() if r.dt is not None]
        if touched:
            add_arrivals(batch.where("dt is not null"), lake_root, touched)
            pages = arrivals(spark, lake_root, touched).select(*RAW_PAGE_COLUMNS)
            refresh_days(spark, pages, boards, lake_root, touched)

    writer = stream.writeStream.foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
