"""Listing view, facets, filters, ordering and report labels over the stored model.

All joins carry the run date `dt` in their key, so a job of one day only meets the
company, city and technology rows of that day. Spark broadcasts a dimension if its size
in bytes allows; a larger one meets the jobs in a shuffle join, where adaptive execution
splits the partition of a hot company.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentlake.functions import columns as C
from talentlake.schemas import JOB_COLUMNS
from talentlake.session import shared_root


def join_company(job: DataFrame, company: DataFrame) -> DataFrame:
    """Each job row with the company name of the same day, null when there is none."""
    names = company.select("dt", "company_id", "company_name")
    return job.join(names, ["dt", "company_id"], "left").select(*JOB_COLUMNS, "company_name")


def join_city(jobs: DataFrame, city: DataFrame) -> DataFrame:
    """Add the city name of the same day; a null city id never matches."""
    names = city.where(F.col("city_id").isNotNull()).select("dt", "city_id", "city_name")
    return jobs.join(names, ["dt", "city_id"], "left").select(*jobs.columns, "city_name")


def join_technology(job_technology: DataFrame, technology: DataFrame) -> DataFrame:
    """Bridge rows with their technology name of the same day, null when unmatched."""
    names = technology.select("dt", "technology_id", "technology_name")
    return job_technology.join(names, ["dt", "technology_id"], "left").select(
        "dt", "job_id", "technology_id", "technology_name"
    )


def collect_tech_stack(named_bridge: DataFrame) -> DataFrame:
    """One sorted list of technology names per (dt, job_id); unmatched names stay null.

    Names are wrapped in a struct before collecting so null names are kept. A job's
    list is bounded by its own tags, so no group grows with the data.
    """
    collected = F.collect_list(F.struct(F.col("technology_name").alias("name"))).alias("named")
    return named_bridge.groupBy("dt", "job_id").agg(collected).select(
        "dt", "job_id", F.sort_array(F.col("named.name")).alias("tech_stack")
    )


def listing_view(job: DataFrame, company: DataFrame, city: DataFrame,
                 technology: DataFrame, job_technology: DataFrame) -> DataFrame:
    """One listing row per job row: job columns, company and city names, technologies.

    A job without bridge rows gets an empty list; bridge rows of unknown jobs are
    ignored. The row count equals the job table's.
    """
    stacks = collect_tech_stack(join_technology(job_technology, technology))
    with_names = join_city(join_company(job, company), city)
    return with_names.join(stacks, ["dt", "job_id"], "left").select(
        *JOB_COLUMNS,
        "company_name",
        "city_name",
        F.coalesce("tech_stack", F.array().cast("array<string>")).alias("tech_stack"),
    )


def model_listing_view(model) -> DataFrame:
    """`listing_view` over an object holding the five tables as attributes."""
    return listing_view(model.job, model.company, model.city, model.technology, model.job_technology)


# Filters. Each keeps rows unchanged and treats an empty criterion as no restriction.


def title_matches(pattern: str) -> Column:
    """Case-insensitive regular expression search anywhere in the title."""
    return F.col("title").rlike("(?iu)" + pattern)


def title_contains(text: str) -> Column:
    """Case-insensitive plain-substring search in the title."""
    return F.contains(F.lower(F.col("title")), F.lower(F.lit(text)))


def filter_title(listings: DataFrame, pattern: str | None, literal: bool = False) -> DataFrame:
    """Keep listings whose title matches a pattern (or contains text when `literal`)."""
    if not pattern:
        return listings
    return listings.where(title_contains(pattern) if literal else title_matches(pattern))


def _isin(listings: DataFrame, column: str, values: Sequence[str] | None) -> DataFrame:
    if not values:
        return listings
    return listings.where(F.col(column).isin(list(values)))


def filter_company(listings: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Keep listings whose company name equals any chosen name exactly."""
    return _isin(listings, "company_name", names)


def filter_city(listings: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Keep listings whose city equals any chosen city exactly; remote jobs never match."""
    return _isin(listings, "city_name", names)


def filter_source(listings: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Keep listings whose board display name equals any chosen name exactly."""
    return _isin(listings, "source", names)


def filter_technology(listings: DataFrame, names: Sequence[str] | None) -> DataFrame:
    """Keep listings having any chosen technology, by whole-tag, case-sensitive equality."""
    if not names:
        return listings
    wanted = F.array(*[F.lit(n) for n in names])
    # True when a tag equals a chosen name; null (so dropped) when no tag does but the list
    # holds a null, so null elements never match.
    return listings.where(F.arrays_overlap("tech_stack", wanted))


def filter_date_range(listings: DataFrame, start: _dt.date | str | None,
                      end: _dt.date | str | None) -> DataFrame:
    """Keep listings collected between two dates inclusive; needs both ends to apply."""
    if start is None or end is None:
        return listings
    return listings.where(
        F.col("collecting_date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )


@dataclass
class SearchCriteria:
    """Search inputs; empty fields restrict nothing."""

    title: str | None = None
    title_literal: bool = False
    companies: Sequence[str] = field(default_factory=tuple)
    cities: Sequence[str] = field(default_factory=tuple)
    sources: Sequence[str] = field(default_factory=tuple)
    technologies: Sequence[str] = field(default_factory=tuple)
    start: _dt.date | str | None = None
    end: _dt.date | str | None = None


def sort_newest_first(listings: DataFrame) -> DataFrame:
    """Newest collection date first, null dates last; ties broken by job id, then dt."""
    return listings.orderBy(
        F.col("collecting_date").desc_nulls_last(), F.col("job_id").asc(), F.col("dt").asc()
    )


def search_listings(listings: DataFrame, criteria: SearchCriteria) -> DataFrame:
    """AND of all given criteria, newest first."""
    out = filter_title(listings, criteria.title, criteria.title_literal)
    out = filter_company(out, criteria.companies)
    out = filter_city(out, criteria.cities)
    out = filter_source(out, criteria.sources)
    out = filter_technology(out, criteria.technologies)
    out = filter_date_range(out, criteria.start, criteria.end)
    return sort_newest_first(out)


def count_results(listings: DataFrame) -> DataFrame:
    """One row with the number of listings, as BIGINT `n`."""
    return listings.agg(F.count(F.lit(1)).cast("bigint").alias("n"))


# Facets and bounds, always computed on the unfiltered view.


def facet_values(listings: DataFrame) -> DataFrame:
    """Distinct non-null (facet, value) pairs for company, city and board, in one scan."""
    pairs = listings.select(
        F.explode(
            F.array(
                F.struct(F.lit("company").alias("facet"), F.col("company_name").alias("value")),
                F.struct(F.lit("city").alias("facet"), F.col("city_name").alias("value")),
                F.struct(F.lit("source").alias("facet"), F.col("source").alias("value")),
            )
        ).alias("p")
    ).select("p.facet", "p.value")
    return pairs.where(F.col("value").isNotNull()).distinct()


def facet_technologies(listings: DataFrame) -> DataFrame:
    """Distinct non-null technology names across all listings."""
    return (
        listings.select(F.explode("tech_stack").alias("technology_name"))
        .where(F.col("technology_name").isNotNull())
        .distinct()
    )


def date_bounds(listings: DataFrame) -> DataFrame:
    """Earliest and latest non-null collection date."""
    return listings.agg(
        F.min("collecting_date").alias("min_date"), F.max("collecting_date").alias("max_date")
    )


def _shuffle_partitions(spark) -> int:
    setting = spark.conf.get("spark.sql.shuffle.partitions", None)
    if setting and setting.isdigit():
        return int(setting)
    return spark.sparkContext.defaultParallelism


def sort_facets(facets: DataFrame, partitions: int | None = None) -> DataFrame:
    """Rank each facet's values by code point and return them ordered by facet, rank.

    A facet such as company grows with the data, so ranks are not computed in one
    task per facet. Values are range-partitioned over (facet, value); the partitioned
    rows are checkpointed so their placement is fixed, each partition counts its rows
    per facet, and a running sum over those counts (one row per partition and facet)
    gives each partition's offset. A value's rank is its offset plus its rank within
    its partition.
    """
    spark = facets.sparkSession
    shared_root(spark)
    n = partitions or _shuffle_partitions(spark)
    placed = (
        facets.select("facet", "value")
        .repartitionByRange(n, "facet", "value")
        .withColumn("part", F.spark_partition_id())
        .checkpoint()
    )
    counts = placed.groupBy("part", "facet").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("facet").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "part", "facet", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    local = Window.partitionBy("part", "facet").orderBy("value")
    ranked = placed.join(F.broadcast(offsets), ["part", "facet"]).select(
        "facet", "value", (F.col("offset") + F.row_number().over(local)).cast("bigint").alias("position")
    )
    return ranked.orderBy("facet", "position")


# Report labels.


def format_listing(listings: DataFrame) -> DataFrame:
    """Report labels of each listing: company, city, contract, salary, tags and date."""
    return listings.select(
        "dt",
        "job_id",
        C.label_or("company_name", C.UNKNOWN_LABEL).alias("company_label"),
        C.label_or("city_name", C.REMOTE_CITY_LABEL).alias("city_label"),
        C.label_or("employment_type", C.UNKNOWN_LABEL).alias("employment_type_label"),
        C.format_salary("salary_rs").alias("salary_label"),
        C.join_tags("tech_stack").alias("tech_label"),
        C.format_date("collecting_date").alias("date_label"),
    )


REPORT_COLUMNS = ["dt", "job_id", "title", "source", "job_url", "seniority", "modality",
                  "company_label", "city_label", "employment_type_label", "salary_label",
                  "tech_label", "date_label"]


def report_rows(listings: DataFrame) -> DataFrame:
    """Listing rows with the report labels, newest first."""
    labels = listings.select(
        "dt", "job_id", "title", "source", "job_url", "seniority", "modality", "collecting_date",
        C.label_or("company_name", C.UNKNOWN_LABEL).alias("company_label"),
        C.label_or("city_name", C.REMOTE_CITY_LABEL).alias("city_label"),
        C.label_or("employment_type", C.UNKNOWN_LABEL).alias("employment_type_label"),
        C.format_salary("salary_rs").alias("salary_label"),
        C.join_tags("tech_stack").alias("tech_label"),
        C.format_date("collecting_date").alias("date_label"),
    )
    return sort_newest_first(labels).select(*REPORT_COLUMNS)


@dataclass
class SearchPage:
    """Everything a search page shows, as lazy DataFrames."""

    results: DataFrame
    count: DataFrame
    facets: DataFrame
    technologies: DataFrame
    bounds: DataFrame


def search_page(listings: DataFrame, criteria: SearchCriteria | None = None) -> SearchPage:
    """Choices and date bounds from the unfiltered view; matching rows with labels.

    Every part reads the listings, so pass a stored view.
    """
    criteria = criteria or SearchCriteria()
    matched = search_listings(listings, criteria)
    return SearchPage(
        results=report_rows(matched),
        count=count_results(matched),
        facets=sort_facets(facet_values(listings)),
        technologies=facet_technologies(listings).orderBy("technology_name"),
        bounds=date_bounds(listings),
    )

