"""Daily rebuilds: idempotent reruns, emptied days, untouched neighbours."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from talentlake.plans import daily
from talentlake.sources import lake
from talentlake.sources.tables import read_table
from talentlake.streaming.ingest import arrivals, ingest_new_pages
from tests.conftest import data_dir
from tests.rows import norm, spark_rows


def stored(spark, root):
    """Every layer of a lake, as multisets of rows."""
    gold = daily.gold_root(root)
    layers = {
        "bronze": lake.scan_raw_pages(spark, lake.lake_path(root, lake.BRONZE_PAGES)),
        "parsed": daily.read_parsed(spark, root),
        "normalized": lake.scan_snapshot(spark, lake.lake_path(root, lake.SILVER_NORMALIZED)),
    }
    for table in ("job", "company", "city", "technology", "job_technology"):
        layers[table] = lake.scan_model_history(spark, gold, table)
    return {k: Counter((r.dt, tuple(norm(x) for x in r)) for r in v.collect())
            for k, v in layers.items()}


def test_rerun_and_emptied_day(spark):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "raw_pages")
    boards = read_table(spark, d, "job_boards")
    days = daily.all_days(raw)[:3]
    root = tempfile.mkdtemp(prefix="talentlake-lake-")
    daily.refresh_days(spark, raw, boards, root, days)
    first = stored(spark, root)
    assert all(first[k] for k in ("bronze", "parsed", "normalized", "job"))

    daily.refresh_days(spark, raw, boards, root, days)
    assert stored(spark, root) == first

    gone = days[0]
    daily.refresh_days(spark, raw.where(F.col("dt") != gone), boards, root, [gone])
    after = stored(spark, root)
    for layer, rows in after.items():
        assert all(day != gone for day, _ in rows), layer
        kept_before = Counter({k: n for k, n in first[layer].items() if k[0] != gone})
        assert rows == kept_before, layer


def test_days_one_at_a_time_equal_all_at_once(spark):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "raw_pages")
    boards = read_table(spark, d, "job_boards")
    days = daily.all_days(raw)[:3]
    together = tempfile.mkdtemp(prefix="talentlake-lake-")
    apart = tempfile.mkdtemp(prefix="talentlake-lake-")
    daily.refresh_days(spark, raw, boards, together, days)
    for day in days:
        daily.refresh_days(spark, raw, boards, apart, [day])
    assert stored(spark, together) == stored(spark, apart)


def test_run_of_one_board_leaves_the_others(spark):
    d = data_dir("sf0.001")
    raw = read_table(spark, d, "raw_pages")
    boards = read_table(spark, d, "job_boards")
    day = daily.all_days(raw)[0]
    root = tempfile.mkdtemp(prefix="talentlake-lake-")
    daily.refresh_days(spark, raw, boards, root, [day])
    first = stored(spark, root)
    snapshot = lake.scan_snapshot(spark, lake.lake_path(root, lake.SILVER_NORMALIZED))
    board = snapshot.groupBy("source").count().orderBy("source").first().source

    daily.refresh_days(spark, raw, boards, root, [day], only=[board])
    assert stored(spark, root) == first

    # Its pages are gone: only this board's day is emptied.
    daily.refresh_days(spark, raw.where(F.col("source") != board), boards, root, [day], only=[board])
    left = lake.scan_snapshot(spark, lake.lake_path(root, lake.SILVER_NORMALIZED))
    assert left.where(F.col("source") == board).count() == 0
    assert left.count() == sum(first["normalized"].values()) - snapshot_count(first, board)


def snapshot_count(layers, board):
    return sum(n for (_day, row), n in layers["normalized"].items() if board in row)


def test_run_of_one_board_keeps_others_of_the_same_folder(spark):
    raw, boards = (read_table(spark, data_dir("sf0.001"), t) for t in ("raw_pages", "job_boards"))
    day = daily.all_days(raw)[0]
    one = raw.where(F.col("dt") == day).join(boards, F.col("source") == F.col("name")).where(
        "status_code = 200").drop(*boards.columns).orderBy("source").first().source
    # Two made-up boards whose names differ in a dot, with the pages of a real one.
    names = ["A.com", "Acom"]
    twins = [boards.where(F.col("name") == one).withColumn("name", F.lit(n)) for n in names]
    pages = [raw.where((F.col("source") == one) & (F.col("dt") == day)).withColumn("source", F.lit(n)) for n in names]
    root = tempfile.mkdtemp(prefix="talentlake-lake-")
    registry, both = twins[0].unionAll(twins[1]), pages[0].unionAll(pages[1])
    daily.refresh_days(spark, both, registry, root, [day])
    first = stored(spark, root)
    for name in names:
        daily.refresh_days(spark, both, registry, root, [day], only=[name])
        assert stored(spark, root) == first
    daily.refresh_days(spark, both.limit(0), registry, root, [day], only=["A.com"])
    for layer in ("bronze", "parsed", "normalized"):
        left = stored(spark, root)[layer]
        assert left and left == Counter({k: n for k, n in first[layer].items() if "Acom" in k[1]})


def test_intake_starts_over_with_a_new_checkpoint(spark):
    raw, boards = (read_table(spark, data_dir("sf0.001"), t) for t in ("raw_pages", "job_boards"))
    days = daily.all_days(raw)[:2]
    root = tempfile.mkdtemp(prefix="talentlake-inbox-")
    for day in days:
        raw.where(F.col("dt") == day).write.mode("append").parquet(f"{root}/inbox")
        # A new checkpoint for each run, which thus meets the files of earlier runs again.
        ingest_new_pages(spark, f"{root}/inbox", boards, f"{root}/lake", f"{root}/progress-{day}", files_per_batch=2)
    arrived = arrivals(spark, f"{root}/lake").select(*raw.columns)
    assert spark_rows(arrived) == spark_rows(raw.where(F.col("dt").isin(days)))
    daily.refresh_days(spark, raw, boards, f"{root}/batch", days)
    assert stored(spark, f"{root}/lake") == stored(spark, f"{root}/batch")


def test_postings_taken_down_stay_away(spark):
    d = data_dir("sf0.001")
    raw, boards = read_table(spark, d, "raw_pages"), read_table(spark, d, "job_boards")
    days = daily.all_days(raw)[:3]
    root = tempfile.mkdtemp(prefix="talentlake-lake-")
    daily.refresh_days(spark, raw, boards, root, days)
    before = stored(spark, root)
    # Two addresses of the first day; other days keep all their rows unless they have them too.
    urls = [r.job_url for r in lake.scan_model_history(spark, daily.gold_root(root), "job", days[:1]).where(
        "job_url is not null").orderBy("job_url").limit(2).collect()]
    asked = spark.createDataFrame([(u,) for u in urls] + [(None,)], "url string")
    touched = daily.take_down(spark, asked, root)
    assert days[0] in touched
    after = stored(spark, root)
    assert after["bronze"] == before["bronze"]
    for layer in ("parsed", "normalized"):
        assert after[layer] == Counter({k: n for k, n in before[layer].items() if not set(urls) & set(k[1])})
    assert not [k for k in after["job"] if set(urls) & set(k[1])]
    assert {k: n for k, n in after["job"].items() if k[0] not in touched} == {
        k: n for k, n in before["job"].items() if k[0] not in touched}

    assert daily.take_down(spark, asked, root) == []
    daily.refresh_days(spark, raw, boards, root, days)
    assert stored(spark, root) == after


def test_run_of_all_boards_reads_stored_postings_only_to_return_them(spark, monkeypatch):
    parsed = read_table(spark, data_dir("sf0.001"), "parsed_postings")
    scans, scan = [], lake.scan_snapshot
    monkeypatch.setattr(lake, "scan_snapshot", lambda *args, **named: scans.append(args) or scan(*args, **named))
    daily.normalize_day(spark, parsed, tempfile.mkdtemp(prefix="talentlake-test-"), daily.all_days(parsed)[:1])
    assert len(scans) == 1
