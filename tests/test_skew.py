"""Exact results when one key holds a third of all rows. Rows are made up for the test."""

import datetime as dt
import hashlib
import re

from pyspark.sql import functions as F

from talentlake.operators import model, normalize, search
from talentlake.schemas import PARSED_POSTINGS

DAY = dt.date(2026, 10, 1)


def parsed_rows(n):
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        rows.append((
            "Dev Python" if hot else f"Dev {i}",
            "Hot Co" if hot else f"Co {i % 50}",
            "Recife - PE",
            f"R$ {1000 + i}" if not hot else "R$ 5.000",
            "Pleno", "CLT", ["Python", "SQL"],
            "https://a.example/1" if hot else f"https://a.example/{i}",
            "2026-10-01", "Board A" if i % 2 else "Board B", DAY,
        ))
    return rows


def test_hot_copies_dedup_exactly(spark):
    n = 3000
    parsed = spark.createDataFrame(parsed_rows(n), PARSED_POSTINGS).repartition(8)
    kept = normalize.normalize_postings(parsed)
    hot = kept.where(F.col("company") == "Hot Co").collect()
    assert len(hot) == 2 and {r.source for r in hot} == {"Board A", "Board B"}
    assert kept.count() == 2 + (n - n // 3)
    m = model.build_model(kept)
    assert m.job.where(F.col("title") == "Dev Python").count() == 1
    assert m.job.count() == 1 + (n - n // 3)


def test_hot_company_listing_join_is_exact(spark):
    n = 3000
    parsed = spark.createDataFrame(parsed_rows(n), PARSED_POSTINGS)
    m = model.build_model(normalize.normalize_postings(parsed))
    view = search.model_listing_view(m)
    assert view.count() == m.job.count()
    assert view.where(F.col("company_name").isNull()).count() == 0
    assert view.where(F.size("tech_stack") != 2).count() == 0


def test_postings_are_sorted_only_after_they_are_gathered(spark):
    parsed = spark.createDataFrame(parsed_rows(30), PARSED_POSTINGS)
    plan = normalize.normalize_postings(parsed)._jdf.queryExecution().executedPlan().toString()
    gathered = plan.index("Exchange hashpartitioning")
    assert "Sort " in plan[:gathered] and "Sort " not in plan[gathered:]


def test_tasks_that_sort_postings_do_not_grow_with_the_table(spark):
    parsed = spark.createDataFrame(parsed_rows(30), PARSED_POSTINGS)
    plan = normalize.normalize_postings(parsed)._jdf.queryExecution().executedPlan().toString()
    gathered = re.search(r"Exchange hashpartitioning\(.*?, (\d+)\)", plan)
    assert int(gathered[1]) == normalize.KEY_PARTITIONS > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_technology_names_are_hashed_after_the_shuffle(spark):
    tags = spark.createDataFrame([(DAY, "a1", "python"), (DAY, "a1", "python"), (DAY, "Job 1", "sql")],
                                 "dt date, job_id string, technology_name string")
    pairs = model.job_technology_table(tags)
    plan = pairs._jdf.queryExecution().executedPlan().toString()
    assert "technology_name" in re.search(r"Exchange hashpartitioning\(.*", plan)[0]
    assert sorted((r.job_id, r.technology_id) for r in pairs.collect()) == sorted(
        (job, hashlib.sha256(name).hexdigest()) for job, name in (("a1", b"python"), ("Job 1", b"sql")))


def test_cross_posts_are_deduplicated_from_the_groups_alone(spark):
    postings = normalize.normalize_postings(spark.createDataFrame(parsed_rows(30), PARSED_POSTINGS))
    groups = model.cross_post_groups(postings)
    assert sorted(r.kept for r in groups.collect()) == [False, True]
    # Each window that numbers groups' members reads what the join with the group sizes gives.
    plan = groups._jdf.queryExecution().optimizedPlan().toString()
    window = re.split(r"windowspecdefinition\(dt#\d+, title#", plan)[1]
    assert "Join Inner" in window.split("windowspecdefinition")[0]
