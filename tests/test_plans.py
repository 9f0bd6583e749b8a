"""Plan shapes that the engine relies on at scale, checked with `explain`."""

import io
import os
import tempfile
from contextlib import redirect_stdout

from talentlake.operators import normalize, pages, search
from talentlake.plans import daily, jobs
from talentlake.sources import lake
from talentlake.sources.tables import ModelTables, read_table
from tests.conftest import data_dir


def plan(df, mode="formatted"):
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_dedup_limits_groups_before_the_shuffle(spark):
    parsed = read_table(spark, data_dir("sf0.001"), "parsed_postings")
    tree = plan(normalize.normalize_postings(parsed)).split("\n\n")[0].splitlines()
    limits = [i for i, line in enumerate(tree) if "WindowGroupLimit" in line]
    shuffle = next(i for i, line in enumerate(tree) if "Exchange" in line)
    # One limit, above the shuffle: a limit below it would sort whole input splits in memory.
    assert len(limits) == 1 and limits[0] < shuffle


def test_listing_reads_only_needed_columns(spark):
    found = jobs.flagship_tech_search(spark, data_dir("sf0.001"))
    text = plan(found)
    job_scan = [line for line in text.splitlines()
                if line.startswith("ReadSchema") and "job_id" in line and "company_id" in line][0]
    for unused in ("employment_type", "job_url", "modality", "seniority", "source:"):
        assert unused not in job_scan


def test_intake_never_shuffles_pages(spark):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "raw_pages")
    boards = read_table(spark, d, "job_boards")
    text = plan(pages.collect_day(raw, boards), "simple")
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "html" not in line
    assert "BroadcastHashJoin" in text


def test_day_reads_list_only_that_day(spark):
    d = data_dir("sf0.001")
    parsed = read_table(spark, d, "parsed_postings")
    days = daily.all_days(parsed)[:3]
    path = os.path.join(tempfile.mkdtemp(prefix="talentlake-test-"), "snap")
    lake.write_daily_snapshot(normalize.normalize_postings(parsed.where(parsed.dt.isin(days))),
                              path, days=days)
    one = lake.scan_snapshot(spark, path, days=[days[1]])
    files = one.inputFiles()
    assert files and all(f"dt={days[1]}" in f for f in files)
    assert {r.dt for r in one.collect()} == {days[1]}


def test_small_dimensions_are_broadcast_without_a_job(spark):
    tracker, group = spark.sparkContext.statusTracker(), "building the listing view"
    spark.sparkContext.setJobGroup(group, group)
    tables = ModelTables.read(spark, data_dir("sf0.001"))
    before = set(tracker.getJobIdsForGroup(group))
    view = search.model_listing_view(tables)
    text = plan(view, "simple")
    assert text.count("BroadcastHashJoin") >= 3
    assert set(tracker.getJobIdsForGroup(group)) == before


def test_most_run_dates_are_read_by_listing_the_layer_once(spark, monkeypatch):
    monkeypatch.setattr(lake, "CHOSEN_FOLDERS", 3)
    path = os.path.join(tempfile.mkdtemp(prefix="talentlake-test-"), "t")
    stored = spark.range(80).selectExpr(
        "id", "concat('b', id % 4) as source_slug", "date_add(date'2026-11-01', cast(id div 4 as int)) as dt")
    lake.replace_partitions(stored, path, "parquet", lake.BOARD_DAY)
    days = daily.all_days(stored)
    for chosen, folders in ((days, 1), (days[1:], 1), (days[:1], 4)):
        found = lake.read_partitions(spark, path, "parquet", stored.schema, lake.BOARD_DAY, days=chosen)
        assert f"InMemoryFileIndex({folders} paths)" in plan(found, "extended")
        assert sorted(r.dt for r in found.collect()) == [d for d in chosen for _ in range(4)]
