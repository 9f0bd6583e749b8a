"""Page intake rules, and the laws of normalization and the listing model on real tables."""

import datetime as dt
import hashlib
from collections import Counter

from pyspark.sql import functions as F

from talentlake.operators import model, normalize, pages
from talentlake.schemas import JOB_BOARDS, NORMALIZED_POSTING_COLUMNS, NORMALIZED_POSTINGS, RAW_PAGES
from talentlake.sources import lake
from talentlake.sources.tables import read_table
from tests.conftest import data_dir
from tests.rows import norm

D1, D2 = dt.date(2026, 11, 17), dt.date(2026, 11, 18)
T = dt.datetime(2026, 11, 17, 9, 0)


def raw(spark, rows):
    return spark.createDataFrame(
        [(s, p, f"u{p}", code, "<html/>", "2026-11-17", d, T) for s, p, code, d in rows], RAW_PAGES
    )


def test_page_manifest(spark):
    boards = spark.createDataFrame(
        [("A", "http://a/p/", 3, "icon_cards"), ("B", "http://b/", None, "list_items"),
         ("C", "http://c/", 0, "list_items")], JOB_BOARDS)
    got = sorted((r.source, r.page or 0, r.url) for r in pages.page_manifest(boards).collect())
    assert got == [("A", 1, "http://a/p/1"), ("A", 2, "http://a/p/2"), ("A", 3, "http://a/p/3"),
                   ("B", 0, "http://b/"), ("C", 0, "http://c/")]


def test_pages_before_failure(spark):
    df = raw(spark, [
        ("A", 1, 200, D1), ("A", 2, 200, D1), ("A", 2, 200, D1), ("A", 3, 503, D1), ("A", 4, 200, D1),
        ("A", 1, 200, D2), ("A", 2, 404, D2), ("A", 2, 200, D2),
        ("B", None, 200, D1), ("B", None, 200, D1),
        ("C", None, 200, D1), ("C", None, 500, D1),
        ("D", 1, 200, D1),
    ])
    got = Counter((r.source, r.page, r.dt) for r in pages.pages_before_failure(df).collect())
    assert got == Counter({("A", 1, D1): 1, ("A", 2, D1): 2, ("A", 1, D2): 1,
                           ("B", None, D1): 2, ("D", 1, D1): 1})


def test_collect_day_keeps_registry_manifest_pages(spark):
    boards = spark.createDataFrame([("A", "http://a/", 2, "icon_cards"),
                                    ("B", "http://b/", None, "list_items")], JOB_BOARDS)
    df = raw(spark, [("A", 1, 200, D1), ("A", 2, 200, D1), ("A", 3, 200, D1),
                     ("B", None, 200, D1), ("B", 1, 200, D1), ("Z", 1, 200, D1)])
    got = sorted((r.source, r.source_slug, r.page or 0) for r in pages.collect_day(df, boards).collect())
    assert got == [("A", "a", 1), ("A", "a", 2), ("B", "b", 0)]
    one_day = pages.collect_day(df, boards, [D1]).count()
    assert one_day == 3 and pages.collect_day(df, boards, [D2]).count() == 0


def test_failures_outside_the_manifest_end_no_board_day(spark):
    boards = spark.createDataFrame([("A", "http://a/", 3, "icon_cards"), ("B", "http://b/", None, "list_items")], JOB_BOARDS)
    df = raw(spark, [("A", None, 500, D1), ("A", 0, 404, D1), ("A", 1, 200, D1), ("A", 2, 200, D1), ("A", 3, 500, D1),
                     ("B", 1, 500, D1), ("B", None, 200, D1)])
    assert {(r.source, r.page) for r in pages.collect_day(df, boards).collect()} == {("A", 1), ("A", 2), ("B", None)}


def mapped_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.select(*NORMALIZED_POSTING_COLUMNS).collect())


def test_normalization_keeps_one_mapped_row_per_key(spark):
    parsed = read_table(spark, data_dir("odd"), "parsed_postings")
    mapped = normalize.map_postings(parsed)
    kept = normalize.normalize_postings(parsed)
    keys = Counter((r.source, r.dt, r.job_id) for r in kept.collect())
    assert all(n == 1 for n in keys.values())
    assert set(keys) == {(r.source, r.dt, r.job_id) for r in mapped.collect()}
    assert not (mapped_rows(kept) - mapped_rows(mapped))


def test_normalization_does_not_depend_on_partitioning(spark):
    parsed = read_table(spark, data_dir("odd"), "parsed_postings")
    a = mapped_rows(normalize.normalize_postings(parsed.repartition(1)))
    b = mapped_rows(normalize.normalize_postings(parsed.repartition(7, "title_raw")))
    assert a == b


def test_model_laws(spark):
    parsed = read_table(spark, data_dir("odd"), "parsed_postings")
    m = model.build_model(normalize.normalize_postings(parsed))
    job = m.job.collect()
    key = Counter((r.dt, r.title, r.company_id, r.city_id) for r in job)
    assert all(n == 1 for n in key.values())
    companies = {(r.dt, r.company_id) for r in m.company.collect()}
    cities = {(r.dt, r.city_id) for r in m.city.collect()}
    techs = {(r.dt, r.technology_id) for r in m.technology.collect()}
    jobs = {(r.dt, r.job_id) for r in job}
    assert all((r.dt, r.company_id) in companies for r in job)
    assert all(r.city_id is None or (r.dt, r.city_id) in cities for r in job)
    bridge = m.job_technology.collect()
    assert all((r.dt, r.job_id) in jobs and (r.dt, r.technology_id) in techs for r in bridge)
    assert {(r.dt, r.technology_id) for r in bridge} == techs
    assert len(bridge) == len({tuple(r) for r in bridge})
    # The tags of the kept postings, read from the stored lists themselves.
    kept = {(r.dt, r.job_id) for r in job}
    tags = {(r.dt, r.job_id): r.tech_stack or [] for r in m.kept.collect()}
    assert tags.keys() == kept
    assert {(r.dt, r.job_id, r.technology_id) for r in bridge} == {
        (*key, hashlib.sha256(tag.lower().encode()).hexdigest()) for key, own in tags.items() for tag in own if tag is not None}


def test_model_days_one_by_one_equal_all_at_once(spark):
    parsed = read_table(spark, data_dir("odd"), "parsed_postings")
    days = sorted(r.dt for r in parsed.select("dt").distinct().collect())[:4]
    normalized = normalize.normalize_postings(parsed.where(F.col("dt").isin(days)))
    together = Counter(tuple(norm(x) for x in r) for r in model.build_model(normalized).job.collect())
    apart = Counter()
    for d in days:
        one = normalize.normalize_postings(parsed.where(F.col("dt") == d))
        apart += Counter(tuple(norm(x) for x in r) for r in model.build_model(one).job.collect())
    assert together == apart


def test_union_sources_pads_missing_columns(spark):
    a = spark.createDataFrame([("x", 1.0)], "title string, salary_rs double")
    b = spark.createDataFrame([("y", "Pleno")], "title string, seniority string")
    got = model.union_sources([a, b])
    assert sorted(tuple(r) for r in got.select("title", "salary_rs", "seniority").collect()) == [
        ("x", 1.0, None), ("y", None, "Pleno")]


def test_cross_post_groups_audit(spark):
    parsed = read_table(spark, data_dir("odd"), "parsed_postings")
    normalized = normalize.normalize_postings(parsed)
    rows = model.cross_post_groups(normalized).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.dt, r.title, r.company, r.city), []).append(r)
    assert groups
    for members in groups.values():
        assert len(members) == members[0].group_size > 1
        assert sum(m.kept for m in members) == 1
    kept = {(r.dt, r.source, r.job_id) for r in rows if r.kept}
    deduped = {(r.dt, r.source, r.job_id) for r in
               model.dedup_across_sources(model.require_title_company(normalized)).collect()}
    assert kept <= deduped
    required = model.require_title_company(normalized).collect()
    counts = Counter((r.dt, r.title, r.company, r.city) for r in required)
    assert {k for k, n in counts.items() if n > 1} == set(groups)


def test_stored_model_equals_the_built_one(spark, tmp_path):
    # Made-up postings; the last two have the same job id, and tags in common.
    day = dt.date(2026, 10, 1)
    row = dict(employment_type=None, job_url="u", source="A", salary_rs=None, modality=None, collecting_date=day, seniority=None, dt=day)
    postings = spark.createDataFrame([
        dict(row, title="Dev", company="C", city=None, job_id="ab12", tech_stack=["SQL", "sql", None]),
        dict(row, title="Dev 2", company="C", city="Recife", job_id="x", tech_stack=None),
        dict(row, title="Dev 3", company="D", city="", job_id="y", tech_stack=["Python", "SQL"]),
        dict(row, title="Dev 4", company="D", city="", job_id="y", tech_stack=["SQL", "Go"]),
    ], NORMALIZED_POSTINGS)
    built = model.build_model(postings)
    lake.write_model(built, str(tmp_path), days=[day])
    for name, table in built.as_dict().items():
        stored = lake.scan_model_history(spark, str(tmp_path), name)
        assert sorted(map(repr, stored.select(*table.columns).collect())) == sorted(map(repr, table.collect())), name
