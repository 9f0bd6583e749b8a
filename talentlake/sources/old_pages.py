"""Pages collected by a single-machine collector, which wrote one file per board and day.

    <folder>/<board slug>/<board slug>-pages-<YYYY-MM-DD>.json

A file holds one page object, an array of them, or null if nothing was fetched, usually
indented. Its name alone tells the board and the run date: the objects' own `source` is
not reliable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake import schemas
from talentlake.functions import columns as C
from talentlake.sources.lake import RAW_LANDING_COLUMNS

FILE_NAME = r"([^/]*)-pages-(\d{4}-\d{2}-\d{2})\.json$"


def read_old_pages(spark: SparkSession, folder: str, boards: DataFrame) -> DataFrame:
    """One row per page object in the files, repeats kept, with the columns of landed pages.

    `source` is the registry's board with the file's slug, the first by code point if
    several have it, and null if none has. Files of other names are left out, and one that
    isn't valid JSON fails the job, as its pages would be lost without a word.
    """
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.RAW_PAGES if f.name not in ("source", "dt"))
    pages = spark.read.schema(f"{schema}, unread string").json(
        folder, multiLine=True, columnNameOfCorruptRecord="unread", pathGlobFilter="*-pages-*.json", recursiveFileLookup=True)
    # Spark gives the path as in a URL, where a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    named = pages.select("*", F.regexp_extract(path, FILE_NAME, 1).alias("source_slug"),
                         F.to_date(F.regexp_extract(path, FILE_NAME, 2)).alias("dt"))
    names = boards.groupBy(C.source_slug("name").alias("source_slug")).agg(F.min("name").alias("source"))
    # What can't be read as page objects is kept as text, null among it.
    is_page = F.when(F.col("unread").isNull(), True).when(F.col("unread").rlike(r"^\s*null\s*$"), False).otherwise(
        F.raise_error(F.concat(F.lit("no page objects in "), path)).cast("boolean"))
    found = named.where(is_page & F.col("dt").isNotNull())
    return found.join(names, "source_slug", "left").select(*RAW_LANDING_COLUMNS)
