"""The listing lake: layered tables stored as files partitioned by board and run date.

Layout under a lake root:

    bronze/raw_pages        JSON Lines, partitioned by source_slug, dt
    silver/parsed           JSON Lines, partitioned by source_slug, dt
    silver/normalized       Parquet,    partitioned by source_slug, dt
    gold/<table>            Parquet,    partitioned by dt (job, company, city,
                                        technology, job_technology)
    requests/taken_down     Parquet: addresses whose postings must not be stored

Writes replace whole partitions. Partitions present in the written rows are replaced
through Spark's dynamic partition overwrite (task output is committed only when the
job succeeds, so a lost executor just reruns tasks). A partition that the caller
lists, or that belongs to a replaced day, but has no rows is overwritten with an
empty frame, or with a blank line in JSON Lines, so a rerun of a day that lost its input leaves that day empty.
"""

from __future__ import annotations

import datetime as _dt
import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from talentlake import schemas
from talentlake.functions import columns as C
from talentlake.operators.model import ListingModel, explode_technologies, job_table, model_from_kept

BRONZE_PAGES = "bronze/raw_pages"
SILVER_PARSED = "silver/parsed"
SILVER_NORMALIZED = "silver/normalized"
GOLD = "gold"
TAKEN_DOWN = "requests/taken_down"  # addresses of postings that must not be stored
TAKEN_DOWN_SCHEMA = StructType([StructField("taken_down", StringType())])

BOARD_DAY = ("source_slug", "dt")
# Timestamps keep microseconds in JSON.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Shuffle partitions before a partitioned write. Adaptive execution splits a large one by its
# map tasks, and each part then writes a file into every folder of that partition; with this
# many, a shuffle partition is small unless it holds a hot folder. Spark measures the size of
# each one only below 2,000.
WRITE_PARTITIONS = 1999
EMPTYING_THREADS = 16  # folders emptied at a time
CHOSEN_FOLDERS = 500  # so many folders are always read by listing them alone
WHOLE_LAYER_SHARE = 10  # of more, the whole layer is listed if it has at most so many times as many

_JSON_OPTIONS = {"timestampNTZFormat": TIMESTAMP_NTZ_FORMAT, "encoding": "UTF-8"}


def lake_path(root: str, layer: str) -> str:
    return posixpath.join(root, layer)


# Partition folders.

# Characters Spark escapes in partition folder names, as %XX.
_ESCAPED = set('"#%\'*/:=?\\\x7f{[]^') | {chr(i) for i in range(1, 32)}


def _escape(value: str) -> str:
    return "".join(f"%{ord(ch):02X}" if ch in _ESCAPED else ch for ch in value)


def _render(value) -> str:
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    if isinstance(value, _dt.date):
        return value.isoformat()
    return _escape(str(value))


def partition_dir(root: str, spec: Mapping[str, object]) -> str:
    return posixpath.join(root, *[f"{k}={_render(v)}" for k, v in spec.items()])


def _day_glob(path: str, partition_cols: Sequence[str], days=None) -> str:
    """Glob pattern of the partition folders, narrowed to run dates when given."""
    dates = "*" if days is None else "{" + ",".join(sorted({_key([d])[0] for d in days})) + "}"
    return posixpath.join(path, *[f"{c}={dates}" if c == "dt" else f"{c}=*" for c in partition_cols])


def _partition_folders(spark: SparkSession, path: str, partition_cols: Sequence[str], days=None):
    """Existing partition folders under `path` (of the given run dates only), found by
    globbing folder names, so a long history is never listed file by file.

    They stay in an array of the JVM, so counting them fetches none.
    """
    if days is not None and not days:
        return []
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    _root, fs = hadoop_path(spark, path)
    return hadoop.FileUtil.stat2Paths(fs.globStatus(hadoop.Path(_day_glob(path, partition_cols, days)))) or []


def existing_partitions(spark: SparkSession, path: str, fmt: str,
                        partition_cols: Sequence[str], days=None) -> set[tuple]:
    """Partition values of the folders under `path`, from folder names only.

    Values come back as strings (dates as ISO text); no file is listed or read.
    """
    found = set()
    names = "/".join(f"{re.escape(c)}=([^/]*)" for c in partition_cols)
    pattern = re.compile("/" + names + "/?$")
    for folder in _partition_folders(spark, path, partition_cols, days):
        m = pattern.search(folder.toString())
        if m:
            found.add(tuple(unquote(v) for v in m.groups()))
    return found


def read_partitions(spark: SparkSession, path: str, fmt: str, schema: StructType,
                    partition_cols: Sequence[str], days=None,
                    options: Mapping[str, str] | None = None) -> DataFrame:
    """Read a partitioned layer with a declared schema; with `days`, only the folders of
    those run dates are read. No matching folder gives an empty table.

    Spark lists chosen folders one by one, which takes ten times as long for each as listing
    a whole layer. So they are listed alone only if they are few, or a small part of it.
    """
    reader = spark.read.schema(schema).options(**dict(options or {})).format(fmt)
    if days is None or "dt" not in partition_cols:
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return reader.load(path)
    found = len(_partition_folders(spark, path, partition_cols, days))
    if not found:
        return spark.createDataFrame([], schema)
    if found <= CHOSEN_FOLDERS or found * WHOLE_LAYER_SHARE < len(_partition_folders(spark, path, partition_cols)):
        return reader.option("basePath", path).load(_day_glob(path, partition_cols, days))
    return _narrow(reader.load(path), days)


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def _key(values: Iterable) -> tuple:
    return tuple(
        None if v is None or v == "__HIVE_DEFAULT_PARTITION__"
        else v.isoformat() if isinstance(v, _dt.date) else str(v)
        for v in values
    )


def _gather(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.hint("rebalance", WRITE_PARTITIONS, *cols)


def replace_partitions(df: DataFrame, path: str, fmt: str, partition_cols: Sequence[str],
                       days: Iterable | None = None, boards: Iterable[str] | None = None,
                       options: Mapping[str, str] | None = None,
                       cluster_by: Sequence[str] = (), gathered: bool = False) -> None:
    """Write `df` partitioned by `partition_cols`, replacing exactly the partitions it
    holds, plus these, emptied when `df` has no rows for them: every stored partition
    whose `dt` is in `days`, and with `boards`, only those of these board folders. Only
    the folders of these days are listed.

    With `cluster_by`, rows are first rebalanced on the partition columns: adaptive
    execution splits a partition that is too large over several tasks (a hot day or
    board-day never lands in one task) and merges small ones, so files are neither
    tiny nor huge, and a folder that is not hot gets one file; within a task rows are sorted by the partition columns and then
    `cluster_by`, so files come out ordered for data skipping. Rows that were rebalanced
    before (`gathered`) are only sorted.
    Other partitions are left untouched. The set of partitions is small (boards times
    days), so it is gathered on the driver; the rows never are.
    """
    spark = df.sparkSession
    options = dict(options or {})
    cols = list(partition_cols)
    wanted: set[tuple] = set()
    if days is not None:
        # Only partitions already stored need emptying; one that is not there is empty.
        wanted = {_key(p) for p in existing_partitions(spark, path, fmt, cols, list(days))}
        if boards is not None:
            within = set(boards)
            wanted = {k for k in wanted if k[cols.index("source_slug")] in within}
    # The partitions written are observed during the write itself, so finding them
    # costs no extra pass over the data.
    seen = Observation("written_partitions")
    if cluster_by:
        df = (df if gathered else _gather(df, cols)).sortWithinPartitions(*cols, *cluster_by)
    observed = df.observe(seen, F.collect_set(F.struct(*cols)).alias("keys"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**options)
        .partitionBy(*cols)
        .format(fmt)
        .save(path)
    )
    stale = wanted - {_key(k) for k in (seen.get.get("keys") or [])}
    if fmt == "json":  # a blank line holds no row, so one job can empty any number of folders
        if stale:
            blank = StructType([StructField(c, StringType()) for c in ("value", *cols)])
            (
                spark.createDataFrame([("", *key) for key in stale], blank).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy(*cols).text(path)
            )
        return
    data_schema = StructType([f for f in df.schema.fields if f.name not in cols])
    empty = spark.createDataFrame([], data_schema)

    def clear(key: tuple) -> None:
        empty.write.mode("overwrite").options(**options).format(fmt).save(partition_dir(path, dict(zip(cols, key))))

    # Each is a short Spark job that mostly waits for the file system.
    with ThreadPoolExecutor(EMPTYING_THREADS) as pool:
        list(pool.map(clear, stale))


def _with_slug(df: DataFrame) -> DataFrame:
    if "source_slug" in df.columns:
        return df
    return df.withColumn("source_slug", C.source_slug("source"))


def _board_day_schema(data: StructType) -> StructType:
    fields = [f for f in data.fields if f.name not in BOARD_DAY]
    return StructType(fields + [StructField("source_slug", StringType()),
                                StructField("dt", DateType())])


def _narrow(df: DataFrame, days=None, sources=None) -> DataFrame:
    if days is not None:
        df = df.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))
    if sources is not None:
        df = df.where(F.col("source").isin(list(sources)))
    return df


# Raw pages (bronze).

RAW_LANDING_SCHEMA = _board_day_schema(schemas.RAW_PAGES)
RAW_LANDING_COLUMNS = ["source", "source_slug", "page", "url", "status_code", "html",
                       "collecting_date", "dt", "fetched_at"]


def land_raw_pages(pages: DataFrame, path: str, days: Iterable | None = None,
                   boards: Iterable[str] | None = None) -> None:
    """Store fetched pages as JSON Lines per (source_slug, dt), replacing those board-days."""
    replace_partitions(_with_slug(pages).select(*RAW_LANDING_COLUMNS), path, "json", BOARD_DAY,
                       days=days, boards=boards, options=_JSON_OPTIONS,
                       cluster_by=("page", "url", "fetched_at"))


def scan_raw_pages(spark: SparkSession, path: str, days=None, sources=None,
                   multi_line: bool = False) -> DataFrame:
    """Landed raw pages as a typed table; source slug and run date come from folders.

    Each JSON value may be one page object or an array of them; `[]` and `null`
    give no rows. Set `multi_line` for indented files holding one value each.
    """
    options = dict(_JSON_OPTIONS, **({"multiLine": "true"} if multi_line else {}))
    df = read_partitions(spark, path, "json", RAW_LANDING_SCHEMA, BOARD_DAY, days, options)
    df = df.select(*RAW_LANDING_COLUMNS)
    data_cols = [c for c in RAW_LANDING_COLUMNS if c not in BOARD_DAY]
    not_all_null = None
    for c in data_cols:
        cond = F.col(c).isNotNull()
        not_all_null = cond if not_all_null is None else not_all_null | cond
    return _narrow(df.where(not_all_null), days, sources)


# Parsed postings (silver, JSON Lines).


def write_postings_jsonl(postings: DataFrame, path: str, days: Iterable | None = None,
                         boards: Iterable[str] | None = None) -> None:
    """Write postings as UTF-8 JSON Lines per (source_slug, dt), nulls written explicitly."""
    replace_partitions(_with_slug(postings), path, "json", BOARD_DAY, days=days, boards=boards,
                       options={**_JSON_OPTIONS, "ignoreNullFields": "false"},
                       cluster_by=("job_url_raw", "title_raw"))


def scan_postings_jsonl(spark: SparkSession, path: str, days=None, sources=None,
                        schema: StructType = schemas.PARSED_POSTINGS) -> DataFrame:
    """Parsed postings read with a declared schema (never inferred), narrowed by
    run dates and board names; the folders' partition values prune the scan."""
    df = read_partitions(spark, path, "json", _board_day_schema(schema), BOARD_DAY, days,
                         _JSON_OPTIONS)
    return _narrow(df, days, sources).select(*[f.name for f in schema.fields])


# Normalized snapshot (silver, Parquet).

SNAPSHOT_SCHEMA = _board_day_schema(schemas.NORMALIZED_POSTINGS)


def write_daily_snapshot(postings: DataFrame, path: str, days: Iterable | None = None,
                         boards: Iterable[str] | None = None) -> None:
    """Replace board-days of normalized postings in a Parquet table by (source_slug, dt)."""
    replace_partitions(_with_slug(postings).select(*schemas.SNAPSHOT_COLUMNS), path, "parquet",
                       BOARD_DAY, days=days, boards=boards, cluster_by=("job_id",))


def scan_snapshot(spark: SparkSession, path: str, days=None, sources=None) -> DataFrame:
    """Stored normalized postings, narrowed by run dates and boards."""
    df = read_partitions(spark, path, "parquet", SNAPSHOT_SCHEMA, BOARD_DAY, days)
    return _narrow(df, days, sources).select(*schemas.SNAPSHOT_COLUMNS)


def scan_daily_snapshot(spark: SparkSession, path: str, day) -> DataFrame:
    """One run date's normalized postings of every board; only that date is read."""
    return scan_snapshot(spark, path, days=[day])


# Model tables (gold).


# What the model tables take from the kept postings.
JOB_SOURCE_COLUMNS = [*(c for c in schemas.JOB_COLUMNS if c not in ("company_id", "city_id")),
                      "company", "city", "tech_stack_normalized"]

# Row keys that order each model table's files within a run date.
MODEL_CLUSTER_KEYS = {
    "job": ("job_id",),
    "company": ("company_name",),
    "city": ("city_name",),
    "technology": ("technology_name",),
    "job_technology": ("job_id", "technology_id"),
}


def write_model(model: ListingModel, root: str, days: Iterable | None = None) -> None:
    """Store the five tables under `root/<table>`, each partitioned by dt.

    The kept postings are persisted once and released after the five writes, so all
    tables come from one evaluation; the choice of kept rows is deterministic, so a
    recomputed lost block yields the same rows. Jobs and their tags are gathered by run
    date first and get their hashed keys then, as these are much longer than the names.
    """
    kept = model.kept.select(*JOB_SOURCE_COLUMNS).withColumn("job_id", C.short_id("job_id")).persist()
    try:
        jobs = _gather(kept.drop("tech_stack_normalized"), ["dt"]).withColumn("job_id", C.long_id("job_id"))
        # A job's tags are gathered as one row; jobs with the same id share one.
        tags = kept.where(F.size("tech_stack_normalized") > 0).groupBy("dt", "job_id").agg(
            F.flatten(F.collect_set("tech_stack_normalized")).alias("tech_stack_normalized"))
        tags = _gather(tags, ["dt"]).withColumn("job_id", C.long_id("job_id")).withColumn(
            "tech_stack_normalized", F.array_distinct("tech_stack_normalized"))
        pairs = explode_technologies(tags).select(
            "job_id", C.surrogate_key("technology_name").alias("technology_id"), "dt")
        tables = {**model_from_kept(kept).as_dict(), "job": job_table(jobs), "job_technology": pairs}
        for name, df in tables.items():
            replace_partitions(df, posixpath.join(root, name), "parquet", ["dt"], days=days,
                               cluster_by=MODEL_CLUSTER_KEYS[name], gathered=name in ("job", "job_technology"))
    finally:
        kept.unpersist()


def scan_model_table(spark: SparkSession, path: str, table: str = "job", days=None) -> DataFrame:
    """A stored model table at `path` (a folder partitioned by dt, or files holding a dt
    column), every run date unless `days` narrows it, with dt as a column."""
    schema = schemas.MODEL_SCHEMAS[table]
    if days is not None and _partition_folders(spark, path, ["dt"]):
        df = read_partitions(spark, path, "parquet", schema, ["dt"], days)
    else:
        df = spark.read.schema(schema).parquet(path)
    if days is not None:
        df = df.where(F.col("dt").isin([F.lit(d).cast("date") for d in days]))
    return df.select(*[f.name for f in schema.fields])


def scan_model_history(spark: SparkSession, root: str, table: str = "job", days=None) -> DataFrame:
    """Every stored run date of a model table kept under `root/<table>`."""
    return scan_model_table(spark, posixpath.join(root, table), table, days)


class StoredModel:
    """The five model tables read from a gold root (all run dates, or `days`), e.g. to
    search a lake: `search.model_listing_view(StoredModel(spark, gold_root))`."""

    def __init__(self, spark: SparkSession, root: str, days=None):
        for name in schemas.MODEL_SCHEMAS:
            setattr(self, name, scan_model_history(spark, root, name, days))


# Named tables, plain Parquet writes and file listings.


def publish_table(df: DataFrame, name: str, location: str | None = None) -> DataFrame:
    """Create or replace the named table holding `df`, and read it back by name.

    With a `location` the table's files live there (a shared folder on a cluster);
    otherwise in the session's warehouse.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def write_parquet(df: DataFrame, path: str, partition_by: str | Sequence[str] | None = None,
                  mode: str = "append") -> None:
    """Write Parquet, appending by default, optionally partitioned."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*([partition_by] if isinstance(partition_by, str) else partition_by))
    writer.parquet(path)


def scan_lake_files(spark: SparkSession, prefix: str, with_content: bool = False) -> DataFrame:
    """Files under a prefix as (path, length, modification_time[, content]).

    Bytes are read only when asked; listing alone reads no file contents.
    """
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(prefix)
    cols = [F.col("path"), F.col("length"), F.col("modificationTime").alias("modification_time")]
    if with_content:
        cols.append(F.col("content"))
    return df.select(*cols)
