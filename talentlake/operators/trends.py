"""Reports over the stored model and the intake: demand, pay and collection health.

All are grouped aggregations with map-side combining, so a hot technology or board
reaches its reducer as one partial row per map task, never as its raw rows.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentlake.operators.joins import broadcast_within
from talentlake.operators.pages import collect_day
from talentlake.operators.search import join_city

# Accuracy of the salary quantile sketch: rank error at most 1/ACCURACY of the group.
SALARY_QUANTILE_ACCURACY = 10000


def known_bridge(job: DataFrame, technology: DataFrame, job_technology: DataFrame) -> DataFrame:
    """Bridge rows of jobs present that day, with their technology names."""
    jobs = job.select("dt", "job_id")
    names = technology.select("dt", "technology_id", "technology_name")
    return (
        job_technology.join(jobs, ["dt", "job_id"], "left_semi")
        .join(names, ["dt", "technology_id"], "inner")
    )


def technology_demand(job: DataFrame, technology: DataFrame, job_technology: DataFrame) -> DataFrame:
    """Listings per run date and technology, with their share of all listings that day."""
    per_tech = known_bridge(job, technology, job_technology).groupBy("dt", "technology_name").agg(
        F.count(F.lit(1)).alias("listings")
    )
    per_day = job.groupBy("dt").agg(F.count(F.lit(1)).alias("day_listings"))
    return per_tech.join(per_day, "dt").select(
        "dt", "technology_name", F.col("listings").cast("bigint").alias("listings"),
        (F.col("listings") / F.col("day_listings")).alias("share"),
    )


def salary_by_technology(job: DataFrame, technology: DataFrame,
                         job_technology: DataFrame) -> DataFrame:
    """Per technology and month of collection: listings with a known salary and their
    approximate median salary (a bounded-memory quantile sketch per group)."""
    paid = job.where(F.col("salary_rs").isNotNull() & F.col("collecting_date").isNotNull()).select(
        "dt", "job_id", "salary_rs", F.trunc("collecting_date", "month").alias("month")
    )
    names = technology.select("dt", "technology_id", "technology_name")
    tagged = job_technology.join(names, ["dt", "technology_id"]).join(paid, ["dt", "job_id"])
    return tagged.groupBy("technology_name", "month").agg(
        F.count(F.lit(1)).cast("bigint").alias("listings"),
        F.percentile_approx("salary_rs", 0.5, SALARY_QUANTILE_ACCURACY).alias("median_salary_rs"),
    )


def board_day_yield(pages: DataFrame, boards: DataFrame, postings: DataFrame) -> DataFrame:
    """Per registry board and run date: responses fetched, pages kept by the intake, and
    cards extracted from the kept pages (`postings` is their extraction)."""
    registry = boards.select(F.col("name").alias("source"))
    fetched = pages.join(registry, "source", "left_semi").groupBy("source", "dt").agg(
        F.count(F.lit(1)).alias("pages_fetched"))
    kept = collect_day(pages, boards).groupBy("source", "dt").agg(F.count(F.lit(1)).alias("pages_kept"))
    cards = postings.groupBy("source", "dt").agg(F.count(F.lit(1)).alias("cards"))
    out = fetched.join(kept, ["source", "dt"], "left").join(cards, ["source", "dt"], "left")
    return out.select(
        "source", "dt",
        F.col("pages_fetched").cast("bigint").alias("pages_fetched"),
        F.coalesce("pages_kept", F.lit(0)).cast("bigint").alias("pages_kept"),
        F.coalesce("cards", F.lit(0)).cast("bigint").alias("cards"),
    )


def listing_changes(job: DataFrame) -> DataFrame:
    """Turnover between consecutive stored run dates: per run date and job, 'new' when
    the job was not listed on the previous run date, 'continuing' when it was, and
    'gone' when it was listed on the previous run date but not on this one.

    The run dates form a small table (one row per date), ranked in a single task to pair
    each date with the one before it; the jobs themselves meet in one full outer join
    on (dt, job_id), so no job list is gathered anywhere.
    """
    listed = job.select("dt", "job_id").distinct()
    dates = listed.select("dt").distinct()
    order = Window.orderBy("dt")
    pairs = broadcast_within(dates.select("dt", F.lag("dt").over(order).alias("prev_dt")))
    following = pairs.where(F.col("prev_dt").isNotNull()).select(
        F.col("prev_dt").alias("dt"), F.col("dt").alias("next_dt"))
    earlier = listed.join(following, "dt").select(
        F.col("next_dt").alias("dt"), "job_id", F.lit(True).alias("was_listed"))
    now = listed.withColumn("is_listed", F.lit(True))
    both = now.join(earlier, ["dt", "job_id"], "full_outer").join(pairs, "dt", "left")
    status = (F.when(F.col("is_listed") & F.col("was_listed"), F.lit("continuing"))
              .when(F.col("is_listed"), F.lit("new"))
              .otherwise(F.lit("gone")))
    return both.select("dt", "job_id", "prev_dt", status.alias("status"))


def technology_pairs(job: DataFrame, technology: DataFrame, job_technology: DataFrame) -> DataFrame:
    """Technologies that jobs ask for together, and how much more often than by chance.

    A job counts once however many days it is listed. One row per pair that at least one
    job has: `jobs` with both, the shares of these among the jobs with either one, and
    `lift`, which is 1 for technologies that meet only by chance. Each job gives the pairs
    of its own few tags, which are counted within each task before the shuffle.
    """
    tags = known_bridge(job, technology, job_technology).where(F.col("technology_name").isNotNull()).groupBy(
        "job_id").agg(F.sort_array(F.collect_set("technology_name")).alias("tags"))
    # A tag also makes a pair with itself, which counts the jobs that have it.
    pairs = tags.select("tags", F.posexplode("tags").alias("place", "technology_b")).select(
        F.explode(F.slice("tags", F.lit(1), F.col("place") + 1)).alias("technology_a"), "technology_b")
    counts = pairs.groupBy("technology_a", "technology_b").agg(F.count("*").alias("jobs")).checkpoint()

    def alone(side: str) -> DataFrame:
        return counts.where("technology_a = technology_b").select(
            F.col("technology_a").alias(f"technology_{side}"), F.col("jobs").alias(f"jobs_{side}"))

    total = job.agg(F.count_distinct("job_id").cast("double").alias("total"))
    return counts.where("technology_a != technology_b").join(alone("a"), "technology_a").join(
        alone("b"), "technology_b").crossJoin(F.broadcast(total)).select(  # a single row
        "technology_a", "technology_b", "jobs", (F.col("jobs") / F.col("jobs_a")).alias("share_a"),
        (F.col("jobs") / F.col("jobs_b")).alias("share_b"),
        (F.col("jobs") * F.col("total") / (F.col("jobs_a").cast("double") * F.col("jobs_b"))).alias("lift"))


REPORT_GROUPS = ("city_name", "seniority", "modality")


def market_report(job: DataFrame, city: DataFrame) -> DataFrame:
    """Jobs and their pay per month, by city, seniority and way of working, with all totals.

    A job counts once a month, as listed last. There is a row for each way to group by any
    of the three; `all_cities` and its like tell a total from the group without a value.
    Averages and medians are exact.

    Jobs of equal group and salary are counted before the eight groupings are made, so these
    repeat only counts, and a median needs the distinct salaries of its group.
    """
    latest = Window.partitionBy("month", "job_id").orderBy(F.desc("dt"))
    monthly = job.select("dt", "job_id", "city_id", "seniority", "modality", "salary_rs",
                         F.trunc("dt", "month").alias("month"))
    listed = join_city(monthly.withColumn("place", F.row_number().over(latest)).where("place = 1"), city)
    counts = listed.groupBy("month", *REPORT_GROUPS, "salary_rs").agg(F.count("*").alias("n"))
    sets = [["month", *chosen] for size in range(len(REPORT_GROUPS) + 1) for chosen in combinations(REPORT_GROUPS, size)]
    paid = F.when(F.col("salary_rs").isNotNull(), F.col("n"))
    return counts.groupingSets(sets, "month", *REPORT_GROUPS).agg(
        *[(F.grouping(g) == 1).alias(f"all_{g}") for g in REPORT_GROUPS],
        F.sum("n").alias("jobs"), F.coalesce(F.sum(paid), F.lit(0)).alias("paid_jobs"),
        (F.sum(F.col("salary_rs") * F.col("n")) / F.sum(paid)).alias("average_salary"),
        F.percentile("salary_rs", 0.5, F.col("n")).alias("median_salary"),
    ).select("month", F.col("all_city_name").alias("all_cities"), "city_name",
             F.col("all_seniority").alias("all_seniorities"), "seniority",
             F.col("all_modality").alias("all_modalities"), "modality",
             "jobs", "paid_jobs", "average_salary", "median_salary")
