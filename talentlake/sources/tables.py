"""Reading the stored input tables with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from talentlake import schemas

_DECLARED = {
    "job_boards": schemas.JOB_BOARDS,
    "raw_pages": schemas.RAW_PAGES,
    "parsed_postings": schemas.PARSED_POSTINGS,
    **schemas.MODEL_SCHEMAS,
}


def table_path(root: str, name: str) -> str:
    """Location of table `name` stored as `<root>/<name>.parquet`."""
    return posixpath.join(root, f"{name}.parquet")


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer partitions than the session can run at once.

    A small file with one or two row groups is read by one or two tasks, which would
    leave the per-row work that follows on one or two cores. Large inputs already
    split into at least that many partitions and pass through unchanged.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


# Configuration tables: a handful of rows that are only joined or expanded.
CONFIG_TABLES = frozenset({"job_boards"})


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table, checked against its declared schema when it has one."""
    df = spark.read.parquet(table_path(root, name))
    if name not in CONFIG_TABLES:
        df = spread_small_scan(df)
    declared = _DECLARED.get(name)
    if declared is None:
        return df
    missing = [f.name for f in declared.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"table {name} lacks columns {missing}")
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in declared.fields])


class ModelTables:
    """The five listing-model tables, read lazily from one root."""

    NAMES = ("job", "company", "city", "technology", "job_technology")

    def __init__(self, job: DataFrame, company: DataFrame, city: DataFrame,
                 technology: DataFrame, job_technology: DataFrame):
        self.job = job
        self.company = company
        self.city = city
        self.technology = technology
        self.job_technology = job_technology

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "ModelTables":
        return cls(*(read_table(spark, root, n) for n in cls.NAMES))

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in self.NAMES}
