"""Checks of stored data: rows that don't fit together, and fields that boards stop filling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import columns as C


def audit_model(job: DataFrame, company: DataFrame, city: DataFrame, technology: DataFrame,
                job_technology: DataFrame) -> DataFrame:
    """One row per run date of the five model tables, with the rows that fit no other.

    Every row says which keys it names and which key it defines. All of these are counted
    by run date and key in one shuffle, after counting within each task, so neither a hot
    company nor repeated rows on either side of a reference cost or change anything.
    """
    def entry(kind: str, key: str, named: bool = False, wrong: Column | None = None) -> Column:
        """One key of a row: how often it is named and defined, and whether it is wrong."""
        return F.struct(
            F.lit(kind).alias("kind"), F.col(key).alias("key"), F.lit(int(named)).alias("named"),
            (F.lit(not named) & F.col(key).isNotNull()).alias("defined"),
            (F.lit(0) if wrong is None else wrong.cast("int")).alias("wrong"))

    def dimension(table: DataFrame, name: str) -> DataFrame:
        right = C.surrogate_key(f"{name}_name")
        return table.select("dt", F.array(entry(name, f"{name}_id", wrong=~F.col(f"{name}_id").eqNullSafe(right))).alias("entries"))

    entries = reduce(DataFrame.unionAll, [
        job.select("dt", F.array(entry("company", "company_id", named=True), entry("city", "city_id", named=True),
                                 entry("job", "job_id")).alias("entries")),
        job_technology.select("dt", F.array(entry("job", "job_id", named=True),
                                            entry("technology", "technology_id", named=True)).alias("entries")),
        dimension(company, "company"), dimension(city, "city"), dimension(technology, "technology"),
    ]).select("dt", F.inline("entries"))
    keys = entries.groupBy("dt", "kind", "key").agg(
        F.sum("named").alias("named"), F.max("defined").alias("defined"), F.sum("wrong").alias("wrong"))

    def named(kind: str, condition: Column | None = None) -> Column:
        chosen = F.col("kind") == kind
        return F.sum(F.when(chosen if condition is None else chosen & condition, F.col("named")).otherwise(0))

    lost = ~F.col("defined")
    return keys.groupBy("dt").agg(
        named("company").alias("jobs"), named("company", lost).alias("jobs_without_company"),
        named("city", lost & F.col("key").isNotNull()).alias("jobs_without_city"),
        named("job").alias("tags"), named("job", lost).alias("tags_without_job"),
        named("technology", lost).alias("tags_without_technology"), F.sum("wrong").alias("wrong_keys"))


COVERED_FIELDS = ("title_raw", "company_raw", "location_raw", "salary_raw", "seniority_raw", "employment_type_raw",
                  "tech_stack_raw", "job_url_raw")


def field_coverage(parsed: DataFrame) -> DataFrame:
    """How often each board's postings fill each field, per run date and before it.

    One row per board, run date and field. A field is filled unless it is null or empty;
    a list is filled if it has an element. `earlier_share` covers all earlier run dates of
    the board, so a field that a changed page layout empties stands out against it.
    """
    def filled(field: str) -> Column:
        value = F.size(field) > 0 if field == "tech_stack_raw" else F.col(field) != ""
        return F.count_if(value).alias(field)

    # From here on, there is one row per board and run date.
    counts = parsed.groupBy("source", "dt").agg(F.count("*").alias("postings"), *[filled(f) for f in COVERED_FIELDS])
    earlier = Window.partitionBy("source").orderBy("dt").rowsBetween(Window.unboundedPreceding, -1)
    fields = F.inline(F.array(*[F.struct(
        F.lit(f).alias("field"), F.col(f).alias("filled"), F.col(f"earlier_{f}").alias("earlier_filled"))
        for f in COVERED_FIELDS]))
    totals = counts.select("*", F.sum("postings").over(earlier).alias("earlier_postings"),
                           *[F.sum(f).over(earlier).alias(f"earlier_{f}") for f in COVERED_FIELDS])
    return totals.select("source", "dt", "postings", "earlier_postings", fields).select(
        "source", "dt", "field", "postings", "filled", (F.col("filled") / F.col("postings")).alias("share"),
        (F.col("earlier_filled") / F.col("earlier_postings")).alias("earlier_share"))
