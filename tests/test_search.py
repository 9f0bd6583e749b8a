"""Search over the stored model: ranks, ordering and the page as a whole."""

from talentlake.operators import search
from talentlake.plans import jobs
from talentlake.sources.tables import ModelTables
from tests.conftest import data_dir


def listings(spark, folder="odd"):
    return search.model_listing_view(ModelTables.read(spark, data_dir(folder)))


def test_sort_facets_matches_code_point_ranks(spark):
    view = listings(spark)
    facets = search.facet_values(view)
    got = [tuple(r) for r in search.sort_facets(facets, partitions=5).collect()]
    pairs = sorted((r.facet, r.value) for r in facets.collect())
    want, pos, last = [], 0, None
    for facet, value in pairs:
        pos = pos + 1 if facet == last else 1
        last = facet
        want.append((facet, value, pos))
    assert got == want


def test_sort_facets_code_point_order(spark):
    df = spark.createDataFrame([("x", "b"), ("x", "Á"), ("x", "Z"), ("x", "ab"), ("x", "a")],
                               "facet string, value string")
    got = [r.value for r in search.sort_facets(df, partitions=3).collect()]
    assert got == ["Z", "a", "ab", "b", "Á"]


def test_newest_first_order(spark):
    rows = search.sort_newest_first(listings(spark)).select("collecting_date").collect()
    dates = [r.collecting_date for r in rows]
    known = [d for d in dates if d is not None]
    assert known == sorted(known, reverse=True)
    assert all(d is None for d in dates[len(known):])


def test_search_page_has_every_listing(spark):
    d = data_dir("odd")
    page = search.search_page(listings(spark))
    assert page.count.first().n == ModelTables.read(spark, d).job.count()
    assert page.results.count() == page.count.first().n
    bounds = page.bounds.first()
    assert bounds.min_date <= bounds.max_date


def test_filters_keep_some_and_drop_some(spark):
    d = data_dir("sf0.001")
    total = jobs.listing_view(spark, d).count()
    for name in ("filter_title", "filter_company", "filter_technology", "filter_date_range",
                 "filter_source", "filter_title_literal"):
        kept = getattr(jobs, name)(spark, d).count()
        assert 0 < kept < total, name


def test_empty_criteria_restrict_nothing(spark):
    view = listings(spark)
    assert search.search_listings(view, search.SearchCriteria()).count() == view.count()
