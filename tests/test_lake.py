"""Storage: partition replacement, round trips, merges, named tables and file listings."""

import datetime as dt
import os
import tempfile
from collections import Counter
from glob import glob

from pyspark.sql import functions as F

from talentlake.operators import normalize
from talentlake.schemas import PARSED_POSTING_COLUMNS, RAW_PAGES
from talentlake.sources import lake
from talentlake.sources.tables import read_table
from tests.conftest import data_dir
from tests.rows import norm

D1, D2, D3 = dt.date(2026, 11, 17), dt.date(2026, 11, 18), dt.date(2026, 11, 19)


def scratch():
    return tempfile.mkdtemp(prefix="talentlake-test-")


def rows(df, cols=None):
    return Counter(tuple(norm(x) for x in r) for r in (df.select(*cols) if cols else df).collect())


def test_replace_partitions_days(spark):
    path = os.path.join(scratch(), "t")
    first = spark.createDataFrame([(1, D1), (2, D2), (3, D3)], "v int, dt date")
    lake.replace_partitions(first, path, "parquet", ["dt"], days=[D1, D2, D3])
    second = spark.createDataFrame([(10, D1)], "v int, dt date")
    lake.replace_partitions(second, path, "parquet", ["dt"], days=[D1, D2])
    got = rows(spark.read.schema("v int, dt date").parquet(path))
    assert got == Counter({(10, D1): 1, (3, D3): 1})
    lake.replace_partitions(second, path, "parquet", ["dt"], days=[D1, D2])
    assert rows(spark.read.schema("v int, dt date").parquet(path)) == got


def test_each_board_day_gets_one_file(spark):
    path = os.path.join(scratch(), "t")
    rows_of_board_days = spark.range(0, 24_000, 1, 8).selectExpr(
        "sha2(cast(id as string), 256) as v", "concat('b', id % 40) as source_slug", "date_add(date'2026-11-17', cast(id div 40 % 5 as int)) as dt")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")  # so that shuffle partitions of many board-days would be split
    try:
        lake.replace_partitions(rows_of_board_days, path, "json", lake.BOARD_DAY, cluster_by=("v",))
    finally:
        spark.conf.set(size, before)
    assert len(glob(f"{path}/*/*/part-*")) == 200
    assert lake.read_partitions(spark, path, "json", rows_of_board_days.schema, lake.BOARD_DAY, days=[D1, D2]).count() == 9600


def test_vanished_board_days_are_emptied_in_one_job(spark):
    path = os.path.join(scratch(), "t")
    stored = spark.createDataFrame([(i, f"b.{i} é:1", day) for i in range(20) for day in (D1, D2)] + [(99, None, D1)],
                                   "v int, source_slug string, dt date")
    lake.replace_partitions(stored, path, "json", lake.BOARD_DAY, cluster_by=("v",))
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
    before = max(jobs(None))
    lake.replace_partitions(stored.where("v = 3"), path, "json", lake.BOARD_DAY, days=[D1], cluster_by=("v",))
    assert max(jobs(None)) - before < 10
    for days in (None, [D1, D2]):
        left = lake.read_partitions(spark, path, "json", stored.schema, lake.BOARD_DAY, days=days)
        assert rows(left) == rows(stored.where("dt = date'2026-11-18' or v = 3"))


def test_raw_pages_round_trip_with_odd_values(spark):
    t = dt.datetime(2026, 11, 17, 9, 30, 1, 123456)
    data = [
        ("Código.tec 1", 1, "u", 200, "<p>olá\n </p>", "2026-11-17", D1, t),
        ("Código.tec 1", 1, "u", 200, "<p>olá\n </p>", "2026-11-17", D1, t),
        ("B/x", None, "u2", 200, None, "2026-11-18", D2, t),
        ("C", 2, "u3", 200, "", "2026-11-18", D2, t),
    ]
    df = spark.createDataFrame(data, RAW_PAGES)
    path = os.path.join(scratch(), "raw")
    lake.land_raw_pages(df, path, days=[D1, D2])
    back = lake.scan_raw_pages(spark, path)
    assert rows(back, list(RAW_PAGES.fieldNames())) == Counter(data)
    slugs = {r.source_slug for r in back.collect()}
    assert slugs == {"códigotec 1", "b/x", "c"}


def test_scan_raw_pages_accepts_objects_arrays_and_nulls(spark):
    root = scratch()
    folder = os.path.join(root, "source_slug=a", "dt=2026-11-17")
    os.makedirs(folder)
    page = '{"source":"A","page":%d,"url":"u","status_code":200,"html":"<p/>","collecting_date":"2026-11-17","fetched_at":"2026-11-17T09:00:00.000000"}'
    with open(os.path.join(folder, "part-0.json"), "w") as f:
        f.write(page % 1 + "\n")
        f.write("[" + page % 2 + "," + page % 3 + "]\n")
        f.write("[]\nnull\n")
    got = lake.scan_raw_pages(spark, root)
    assert sorted(r.page for r in got.collect()) == [1, 2, 3]
    assert {(r.source_slug, r.dt) for r in got.collect()} == {("a", D1)}


def test_postings_jsonl_round_trip(spark):
    parsed = read_table(spark, data_dir("odd"), "parsed_postings")
    path = os.path.join(scratch(), "parsed")
    days = [r.dt for r in parsed.select("dt").distinct().collect()]
    lake.write_postings_jsonl(parsed, path, days=days)
    back = lake.scan_postings_jsonl(spark, path)
    assert rows(back, PARSED_POSTING_COLUMNS) == rows(parsed, PARSED_POSTING_COLUMNS)
    texts = [open(os.path.join(d, f), encoding="utf-8").read()
             for d, _, fs in os.walk(path) for f in fs if f.endswith(".json")]
    assert any('"salary_raw":null' in t for t in texts)


def test_empty_day_is_emptied_in_snapshot(spark):
    parsed = read_table(spark, data_dir("sf0.001"), "parsed_postings")
    norm = normalize.normalize_postings(parsed)
    days = sorted(r.dt for r in parsed.select("dt").distinct().collect())[:2]
    path = os.path.join(scratch(), "snap")
    lake.write_daily_snapshot(norm.where(F.col("dt").isin(days)), path, days=days)
    lake.write_daily_snapshot(norm.where(F.col("dt") == days[0]).limit(0), path, days=[days[0]])
    left = lake.scan_snapshot(spark, path)
    assert {r.dt for r in left.collect()} == {days[1]}
    assert lake.scan_daily_snapshot(spark, path, days[0]).count() == 0


def test_publish_twice_leaves_one_copy(spark):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "id int, s string")
    location = os.path.join(scratch(), "named")
    lake.publish_table(df, "published_for_test", location)
    back = lake.publish_table(df, "published_for_test", location)
    assert rows(back) == rows(df)
    assert rows(spark.table("published_for_test")) == rows(df)


def test_scan_lake_files(spark):
    root = scratch()
    with open(os.path.join(root, "a.txt"), "wb") as f:
        f.write(b"abc")
    os.makedirs(os.path.join(root, "d"))
    with open(os.path.join(root, "d", "b.bin"), "wb") as f:
        f.write(b"\x00\x01")
    listed = {os.path.basename(r.path): r.length for r in lake.scan_lake_files(spark, root).collect()}
    assert listed == {"a.txt": 3, "b.bin": 2}
    content = lake.scan_lake_files(spark, root, with_content=True).where(F.col("length") == 3)
    assert bytes(content.first().content) == b"abc"


def test_scan_raw_pages_reads_indented_files(spark):
    import json

    root = scratch()
    page = {"source": "A", "page": 1, "url": "u", "status_code": 200, "html": "<p>x</p>",
            "collecting_date": "2026-11-17", "fetched_at": "2026-11-17T09:00:00.000000"}
    layout = {
        ("a", "2026-11-17", "one.json"): page,
        ("a", "2026-11-17", "many.json"): [dict(page, page=2), dict(page, page=3)],
        ("a", "2026-11-18", "empty.json"): [],
        ("b", "2026-11-18", "failed.json"): None,
    }
    for (slug, day, name), value in layout.items():
        folder = os.path.join(root, f"source_slug={slug}", f"dt={day}")
        os.makedirs(folder, exist_ok=True)
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            json.dump(value, f, indent=4)
    got = lake.scan_raw_pages(spark, root, multi_line=True)
    assert sorted((r.source_slug, str(r.dt), r.page) for r in got.collect()) == [
        ("a", "2026-11-17", 1), ("a", "2026-11-17", 2), ("a", "2026-11-17", 3)]
