"""Normalized postings to the five-table listing model, per run date.

Steps, in order: stack the boards, require title and company, keep one posting per
(dt, title, company, city) across boards, fold tag case; then derive `job`,
`company`, `city`, `technology` and `job_technology` from those kept rows. Every
key is a SHA-256 of content, so the bridge needs no join: a technology's key is the
hash of its name.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentlake.functions import columns as C
from talentlake.operators.normalize import keep_first_posting
from talentlake.schemas import JOB_COLUMNS, NORMALIZED_POSTING_COLUMNS

CROSS_BOARD_KEY = ("dt", "title", "company", "city")


def union_sources(tables: Iterable[DataFrame]) -> DataFrame:
    """Stack per-board postings by column name, padding missing columns with null."""
    tables = list(tables)
    if not tables:
        raise ValueError("union_sources needs at least one table")
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tables)
    present = [c for c in NORMALIZED_POSTING_COLUMNS if c in stacked.columns]
    return stacked.select(*present, *[c for c in stacked.columns if c not in present])


def require_title_company(postings: DataFrame) -> DataFrame:
    """Drop postings without a title or a company; empty strings pass."""
    return postings.where(F.col("title").isNotNull() & F.col("company").isNotNull())


def cross_board_preference():
    """Among postings of one (dt, title, company, city), the lowest job id, then board."""
    return [F.col("job_id").asc_nulls_last(), F.col("source").asc_nulls_last()]


def dedup_across_sources(postings: DataFrame) -> DataFrame:
    """One posting per (dt, title, company, city); a null city equals a null city.

    Cross-posts and re-listings under other URLs collapse. Tags of the dropped rows
    are not merged into the kept one.
    """
    return keep_first_posting(postings, CROSS_BOARD_KEY, cross_board_preference())


def fold_tech_case(postings: DataFrame) -> DataFrame:
    """Lower-case each posting's tags and drop the repeats that creates."""
    return postings.withColumn("tech_stack_normalized", C.fold_tech_case("tech_stack"))


def explode_technologies(postings: DataFrame) -> DataFrame:
    """One row per posting and non-null folded tag: (dt, job_id, technology_name)."""
    tags = postings if "tech_stack_normalized" in postings.columns else fold_tech_case(postings)
    return (
        tags.select("dt", "job_id", F.explode("tech_stack_normalized").alias("technology_name"))
        .where(F.col("technology_name").isNotNull())
    )


def company_table(postings: DataFrame) -> DataFrame:
    """Distinct company names per run date with their keys."""
    return (
        postings.select("dt", F.col("company").alias("company_name"))
        .distinct()
        .withColumn("company_id", C.surrogate_key("company_name"))
    )


def city_table(postings: DataFrame) -> DataFrame:
    """Distinct cities per run date with keys; a day with a city-less job gets (null, null)."""
    return (
        postings.select("dt", F.col("city").alias("city_name"))
        .distinct()
        .withColumn("city_id", C.surrogate_key("city_name"))
    )


def technology_table(technologies: DataFrame) -> DataFrame:
    """Distinct folded technology names per run date with their keys."""
    return (
        technologies.select("dt", "technology_name")
        .distinct()
        .withColumn("technology_id", C.surrogate_key("technology_name"))
    )


def job_technology_table(technologies: DataFrame) -> DataFrame:
    """Distinct (dt, job_id, technology_id) pairs; the key is the hash of the name.

    Names are hashed after the shuffle, as they are much shorter than their keys.
    """
    pairs = technologies.select("dt", C.short_id("job_id").alias("job_id"), "technology_name").distinct()
    return pairs.select("dt", C.long_id("job_id").alias("job_id"), C.surrogate_key("technology_name").alias("technology_id"))


def job_table(postings: DataFrame) -> DataFrame:
    """Job facts: company and city swapped for their keys, eleven columns plus dt."""
    return postings.select(
        "job_id",
        C.surrogate_key("company").alias("company_id"),
        C.surrogate_key("city").alias("city_id"),
        *[c for c in JOB_COLUMNS if c not in ("job_id", "company_id", "city_id")],
    )


def kept_postings(postings: DataFrame) -> DataFrame:
    """The postings the model is built from: required fields, one per group, folded tags."""
    return fold_tech_case(dedup_across_sources(require_title_company(postings)))


@dataclass
class ListingModel:
    """The five model tables, all derived from one set of kept postings."""

    job: DataFrame
    company: DataFrame
    city: DataFrame
    technology: DataFrame
    job_technology: DataFrame
    kept: DataFrame | None = None

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "job": self.job,
            "company": self.company,
            "city": self.city,
            "technology": self.technology,
            "job_technology": self.job_technology,
        }


def model_from_kept(kept: DataFrame) -> ListingModel:
    """Derive the five tables from already-kept postings (see `kept_postings`)."""
    techs = explode_technologies(kept)
    return ListingModel(
        job=job_table(kept),
        company=company_table(kept).select("company_name", "company_id", "dt"),
        city=city_table(kept).select("city_name", "city_id", "dt"),
        technology=technology_table(techs).select("technology_name", "technology_id", "dt"),
        job_technology=job_technology_table(techs).select("job_id", "technology_id", "dt"),
        kept=kept,
    )


def build_model(postings: DataFrame) -> ListingModel:
    """Normalized postings of any number of boards and days to the five tables.

    The kept postings are chosen by a deterministic order, so the five tables agree
    even when each is computed by its own action; callers that write all five should
    still persist `kept_postings` once (see the model writer).
    """
    return model_from_kept(kept_postings(postings))


def cross_post_groups(postings: DataFrame) -> DataFrame:
    """Audit of cross-board deduplication: one row per posting whose (dt, title, company,
    city) group holds more than one posting, with the group's size and whether this
    posting is the one kept. Group sizes are counted with map-side combining and joined
    back (a null city matches a null city), so no group is gathered to count it. Only
    postings of such groups are deduplicated again to see which one is kept.
    """
    required = require_title_company(postings)
    sizes = required.groupBy(*CROSS_BOARD_KEY).agg(F.count(F.lit(1)).alias("group_size")).where(
        F.col("group_size") > 1)
    s = sizes.alias("s")
    p = required.select(*CROSS_BOARD_KEY, "source", C.short_id("job_id").alias("job_id"), "job_url").alias("p")
    cond = (
        (F.col("p.dt") == F.col("s.dt")) & (F.col("p.title") == F.col("s.title"))
        & (F.col("p.company") == F.col("s.company")) & F.col("p.city").eqNullSafe(F.col("s.city"))
    )
    members = p.join(s, cond).select("p.*", F.col("s.group_size").cast("bigint").alias("group_size")).withColumn(
        "job_id", C.long_id("job_id"))
    # With the address too, both sides need the same columns, so that Spark shuffles the postings once for both.
    k = dedup_across_sources(members).select("dt", "source", "job_id", "job_url", "group_size").alias("k")
    m = members.alias("m")
    same = reduce(Column.__and__, (F.col(f"m.{c}").eqNullSafe(F.col(f"k.{c}")) for c in k.columns))
    return m.join(k, same, "left").select(
        "m.dt", "m.title", "m.company", "m.city", "m.source", "m.job_id", "m.job_url", "m.group_size",
        F.col("k.dt").isNotNull().alias("kept"),
    )
