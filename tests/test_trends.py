"""Reports checked against plain pandas computations over the same tables."""

import bisect

import pandas as pd

from talentlake.operators import extract, pages
from talentlake.plans import jobs
from talentlake.sources.tables import read_table
from tests.conftest import data_dir


def test_salary_median_within_sketch_error(spark):
    d = data_dir("sf0.01")
    got = jobs.salary_by_technology(spark, d).toPandas()
    job = pd.read_parquet(f"{d}/job.parquet")
    tech = pd.read_parquet(f"{d}/technology.parquet")
    bridge = pd.read_parquet(f"{d}/job_technology.parquet")
    paid = job.dropna(subset=["salary_rs", "collecting_date"])
    rows = bridge.merge(tech, on=["dt", "technology_id"]).merge(paid, on=["dt", "job_id"])
    rows["month"] = pd.to_datetime(rows["collecting_date"]).dt.to_period("M").dt.to_timestamp().dt.date
    exact = rows.groupby(["technology_name", "month"])["salary_rs"].apply(sorted)
    assert len(got) == len(exact)
    for r in got.itertuples():
        values = exact[(r.technology_name, r.month)]
        assert r.listings == len(values)
        below = bisect.bisect_left(values, r.median_salary_rs)
        through = bisect.bisect_right(values, r.median_salary_rs)
        err = 1 + len(values) / 10000
        assert below - err <= len(values) / 2 <= through + err


def test_board_day_yield_counts(spark):
    d = data_dir("sf0.001")
    got = {(r.source, r.dt): (r.pages_fetched, r.pages_kept, r.cards)
           for r in jobs.board_day_yield(spark, d).collect()}
    raw = read_table(spark, d, "raw_pages")
    boards = read_table(spark, d, "job_boards")
    names = {r.name for r in boards.collect()}
    fetched = {}
    for r in raw.collect():
        if r.source in names:
            fetched[(r.source, r.dt)] = fetched.get((r.source, r.dt), 0) + 1
    kept_pages = pages.collect_day(raw, boards)
    kept = {}
    for r in kept_pages.collect():
        kept[(r.source, r.dt)] = kept.get((r.source, r.dt), 0) + 1
    cards = {}
    for r in extract.extract_postings(kept_pages, boards).collect():
        cards[(r.source, r.dt)] = cards.get((r.source, r.dt), 0) + 1
    want = {k: (n, kept.get(k, 0), cards.get(k, 0)) for k, n in fetched.items()}
    assert got == want
