"""Named jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables (`<name>.parquet`:
job_boards, raw_pages, parsed_postings, job, company, city, technology,
job_technology, and the generic `pages`) and returns a lazy DataFrame. Jobs that
write first write to a fresh folder under the session's shared work folder
(`spark.checkpoint.dir`) and return what they read back.

Search parameters used by the jobs are module constants, so a reader sees exactly
what each job asks.
"""

from __future__ import annotations

import datetime as _dt
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentlake.functions import columns as C
from talentlake.operators import extract, health, model, names, normalize, pages, search, trends, vacancies
from talentlake.plans import daily
from talentlake.schemas import (
    NORMALIZED_POSTING_COLUMNS,
    PARSED_POSTING_COLUMNS,
    PARSED_POSTINGS,
)
from talentlake.session import fresh_folder, shared_root
from talentlake.sources import lake
from talentlake.sources.tables import ModelTables, read_table, table_path

# Search parameters of the named jobs.
FLAGSHIP_TECHNOLOGIES = ("python", "spark")
TITLE_PATTERN = "engenheir[oa] de dados"
TITLE_TEXT = "c++"
COMPANIES = ("Grupo Horizonte Talentos", "grupo horizonte talentos")
CITIES = ("Nova Aurélia", "Porto Brisa", "Tamboré-Açu")
SOURCE_LAYOUT = "list_items"
DATE_RANGE = (_dt.date(2026, 6, 1), _dt.date(2026, 6, 30))
SEARCH = search.SearchCriteria(
    title="dados",
    technologies=("python", "sql"),
    start=_dt.date(2026, 6, 1),
    end=_dt.date(2026, 7, 15),
)
SNAPSHOT_DAY = _dt.date(2026, 10, 15)
PUBLISHED_TABLE = "listings"
TAKEN_DOWN_URLS = "7[^0-9]*$"  # addresses whose last digit is 7


def _t(spark: SparkSession, d: str, name: str) -> DataFrame:
    return read_table(spark, d, name)


# Page intake.


def page_manifest(spark: SparkSession, d: str) -> DataFrame:
    return pages.page_manifest(_t(spark, d, "job_boards"))


def keep_ok_pages(spark: SparkSession, d: str) -> DataFrame:
    return pages.keep_ok_pages(_t(spark, d, "raw_pages"))


def pages_before_failure(spark: SparkSession, d: str) -> DataFrame:
    return pages.pages_before_failure(_t(spark, d, "raw_pages"))


def source_slug(spark: SparkSession, d: str) -> DataFrame:
    boards = _t(spark, d, "job_boards")
    return boards.select("name", C.source_slug("name").alias("source_slug"))


def bronze_collect_day(spark: SparkSession, d: str) -> DataFrame:
    """Land every run date of the fetched pages and read the landed layer back."""
    raw = _t(spark, d, "raw_pages")
    root = fresh_folder(spark, "lake")
    return daily.collect_day(spark, raw, _t(spark, d, "job_boards"), root, daily.all_days(raw))


def land_raw_pages(spark: SparkSession, d: str) -> DataFrame:
    raw = _t(spark, d, "raw_pages")
    kept = pages.pages_before_failure(raw)
    path = fresh_folder(spark, "raw_pages")
    lake.land_raw_pages(kept, path, days=daily.all_days(raw))
    return lake.scan_raw_pages(spark, path)


def scan_lake_files(spark: SparkSession, d: str) -> DataFrame:
    """Land the kept pages, then list the landed files with their sizes."""
    raw = _t(spark, d, "raw_pages")
    path = fresh_folder(spark, "raw_pages")
    lake.land_raw_pages(pages.pages_before_failure(raw), path, days=daily.all_days(raw))
    return lake.scan_lake_files(spark, path)


# Extraction.


def extract_records(spark: SparkSession, d: str) -> DataFrame:
    return extract.nav_links(spark.read.parquet(table_path(d, "pages")))


def _extract(spark: SparkSession, d: str, layouts=None) -> DataFrame:
    return extract.extract_postings(_t(spark, d, "raw_pages"), _t(spark, d, "job_boards"), layouts)


def extract_icon_cards(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, [extract.ICON_CARDS])


def extract_list_items(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, [extract.LIST_ITEMS])


def extract_hashtag_cards(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d, [extract.HASHTAG_CARDS])


def extract_postings(spark: SparkSession, d: str) -> DataFrame:
    return _extract(spark, d)


def silver_parse_day(spark: SparkSession, d: str) -> DataFrame:
    """Land the pages of every run date, then parse the landed pages."""
    raw = _t(spark, d, "raw_pages")
    boards = _t(spark, d, "job_boards")
    root = fresh_folder(spark, "lake")
    days = daily.all_days(raw)
    daily.collect_day(spark, raw, boards, root, days)
    return daily.parse_day(spark, boards, root, days)


# Parsed postings storage.


def write_postings_jsonl(spark: SparkSession, d: str) -> DataFrame:
    parsed = _t(spark, d, "parsed_postings")
    path = fresh_folder(spark, "parsed")
    lake.write_postings_jsonl(parsed, path, days=daily.all_days(parsed))
    return lake.scan_postings_jsonl(spark, path).select(*PARSED_POSTING_COLUMNS)


def scan_postings_jsonl(spark: SparkSession, d: str) -> DataFrame:
    """Read back every board and run date from JSON Lines written from the table."""
    parsed = _t(spark, d, "parsed_postings")
    days = daily.all_days(parsed)
    boards = sorted(r.source for r in parsed.select("source").distinct().collect())
    path = fresh_folder(spark, "parsed")
    lake.write_postings_jsonl(parsed, path, days=days)
    return lake.scan_postings_jsonl(spark, path, days=days, sources=boards)


def write_parquet(spark: SparkSession, d: str) -> DataFrame:
    parsed = _t(spark, d, "parsed_postings")
    path = fresh_folder(spark, "parquet")
    lake.write_parquet(parsed, path, partition_by="dt")
    return spark.read.schema(PARSED_POSTINGS).parquet(path).select(*PARSED_POSTING_COLUMNS)


# Normalization.


def _normalized(spark: SparkSession, d: str) -> DataFrame:
    return normalize.normalize_postings(_t(spark, d, "parsed_postings"))


def _required(spark: SparkSession, d: str) -> DataFrame:
    return model.require_title_company(_normalized(spark, d))


def _distinct_of(spark: SparkSession, d: str, column: str) -> DataFrame:
    return _t(spark, d, "parsed_postings").select(column).distinct()


def clean_tech_stack(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "tech_stack_raw").select(
        "tech_stack_raw", C.clean_tech_stack("tech_stack_raw").alias("tech_stack"))


def fold_tech_case(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "tech_stack_raw").select(
        "tech_stack_raw",
        C.fold_tech_case(C.clean_tech_stack("tech_stack_raw")).alias("tech_stack_normalized"))


def parse_salary(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "salary_raw").select(
        "salary_raw", C.parse_salary("salary_raw").alias("salary_rs"))


def clean_title(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "title_raw").select(
        "title_raw", C.clean_title("title_raw").alias("title"))


def extract_city(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "location_raw").select(
        "location_raw", C.extract_city("location_raw").alias("city"))


def classify_modality(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "location_raw").select(
        "location_raw", C.classify_modality("location_raw").alias("modality"))


def parse_collecting_date(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "collecting_date_raw").select(
        "collecting_date_raw", C.parse_collecting_date("collecting_date_raw").alias("collecting_date"))


def classify_seniority(spark: SparkSession, d: str) -> DataFrame:
    pairs = _t(spark, d, "parsed_postings").select(
        "seniority_raw", C.clean_title("title_raw").alias("title")).distinct()
    return pairs.select("seniority_raw", "title",
                        C.classify_seniority("seniority_raw", "title").alias("seniority"))


def surrogate_key(spark: SparkSession, d: str) -> DataFrame:
    return _distinct_of(spark, d, "company_raw").select(
        "company_raw", C.surrogate_key("company_raw").alias("company_id"))


def job_fingerprint(spark: SparkSession, d: str) -> DataFrame:
    parsed = _t(spark, d, "parsed_postings")
    fields = parsed.select(
        C.clean_title("title_raw").alias("title"),
        F.col("company_raw").alias("company"),
        C.extract_city("location_raw").alias("city"),
        F.col("job_url_raw").alias("job_url"),
    ).distinct()
    return fields.select("title", "company", "city", "job_url",
                         C.job_fingerprint("title", "company", "city", "job_url").alias("job_id"))


def normalize_postings(spark: SparkSession, d: str) -> DataFrame:
    return _normalized(spark, d)


def dedup_by_job_id(spark: SparkSession, d: str) -> DataFrame:
    return normalize.dedup_by_job_id(normalize.map_postings(_t(spark, d, "parsed_postings")))


def silver_normalize_day(spark: SparkSession, d: str) -> DataFrame:
    parsed = _t(spark, d, "parsed_postings")
    root = fresh_folder(spark, "lake")
    return daily.normalize_day(spark, parsed, root, daily.all_days(parsed))


def write_daily_snapshot(spark: SparkSession, d: str) -> DataFrame:
    normalized = _normalized(spark, d)
    path = fresh_folder(spark, "normalized")
    lake.write_daily_snapshot(normalized, path, days=daily.all_days(_t(spark, d, "parsed_postings")))
    return lake.scan_snapshot(spark, path)


def scan_daily_snapshot(spark: SparkSession, d: str) -> DataFrame:
    normalized = _normalized(spark, d)
    path = fresh_folder(spark, "normalized")
    lake.write_daily_snapshot(normalized, path, days=daily.all_days(_t(spark, d, "parsed_postings")))
    return lake.scan_daily_snapshot(spark, path, SNAPSHOT_DAY)


# Model.


def require_title_company(spark: SparkSession, d: str) -> DataFrame:
    return _required(spark, d)


def dedup_across_sources(spark: SparkSession, d: str) -> DataFrame:
    return model.dedup_across_sources(_required(spark, d)).select(*NORMALIZED_POSTING_COLUMNS)


def explode_technologies(spark: SparkSession, d: str) -> DataFrame:
    return model.explode_technologies(_required(spark, d))


def company_table(spark: SparkSession, d: str) -> DataFrame:
    return model.company_table(_required(spark, d)).select("dt", "company_name", "company_id")


def city_table(spark: SparkSession, d: str) -> DataFrame:
    return model.city_table(_required(spark, d)).select("dt", "city_name", "city_id")


def technology_table(spark: SparkSession, d: str) -> DataFrame:
    techs = model.explode_technologies(_required(spark, d))
    return model.technology_table(techs).select("dt", "technology_name", "technology_id")


def job_technology_table(spark: SparkSession, d: str) -> DataFrame:
    techs = model.explode_technologies(_required(spark, d))
    return model.job_technology_table(techs).select("dt", "job_id", "technology_id")


def job_table(spark: SparkSession, d: str) -> DataFrame:
    return model.job_table(model.dedup_across_sources(_required(spark, d)))


def build_model(spark: SparkSession, d: str) -> DataFrame:
    return model.build_model(_normalized(spark, d)).job


def write_model(spark: SparkSession, d: str) -> DataFrame:
    parsed = _t(spark, d, "parsed_postings")
    gold = fresh_folder(spark, "gold")
    lake.write_model(model.build_model(normalize.normalize_postings(parsed)), gold,
                     days=daily.all_days(parsed))
    return lake.scan_model_history(spark, gold, "job")


def gold_model_day(spark: SparkSession, d: str) -> DataFrame:
    parsed = _t(spark, d, "parsed_postings")
    root = fresh_folder(spark, "lake")
    days = daily.all_days(parsed)
    daily.normalize_day(spark, parsed, root, days)
    return daily.model_day(spark, root, days)


def refresh_days(spark: SparkSession, d: str) -> DataFrame:
    raw = _t(spark, d, "raw_pages")
    root = fresh_folder(spark, "lake")
    return daily.refresh_days(spark, raw, _t(spark, d, "job_boards"), root, daily.all_days(raw))


def take_down_postings(spark: SparkSession, d: str) -> DataFrame:
    """Build every layer, take some postings down, and build every layer again."""
    raw, boards = _t(spark, d, "raw_pages"), _t(spark, d, "job_boards")
    root, days = fresh_folder(spark, "lake"), daily.all_days(raw)
    daily.refresh_days(spark, raw, boards, root, days)
    urls = daily.read_parsed(spark, root).select("job_url_raw").where(F.col("job_url_raw").rlike(TAKEN_DOWN_URLS))
    daily.take_down(spark, urls.distinct().checkpoint(), root)
    return daily.refresh_days(spark, raw, boards, root, days)


# Stored model and search.


def _listings(spark: SparkSession, d: str) -> DataFrame:
    return search.model_listing_view(ModelTables.read(spark, d))


def scan_model_history(spark: SparkSession, d: str) -> DataFrame:
    return lake.scan_model_table(spark, table_path(d, "job"), "job")


def join_company(spark: SparkSession, d: str) -> DataFrame:
    t = ModelTables.read(spark, d)
    return search.join_company(t.job, t.company)


def join_city(spark: SparkSession, d: str) -> DataFrame:
    t = ModelTables.read(spark, d)
    return search.join_city(search.join_company(t.job, t.company), t.city)


def join_technology(spark: SparkSession, d: str) -> DataFrame:
    t = ModelTables.read(spark, d)
    return search.join_technology(t.job_technology, t.technology)


def collect_tech_stack(spark: SparkSession, d: str) -> DataFrame:
    t = ModelTables.read(spark, d)
    return search.collect_tech_stack(search.join_technology(t.job_technology, t.technology))


def listing_view(spark: SparkSession, d: str) -> DataFrame:
    return _listings(spark, d)


def publish_table(spark: SparkSession, d: str) -> DataFrame:
    return lake.publish_table(_listings(spark, d), PUBLISHED_TABLE,
                              location=fresh_folder(spark, PUBLISHED_TABLE))


def filter_title(spark: SparkSession, d: str) -> DataFrame:
    return search.filter_title(_listings(spark, d), TITLE_PATTERN)


def filter_title_literal(spark: SparkSession, d: str) -> DataFrame:
    return search.filter_title(_listings(spark, d), TITLE_TEXT, literal=True)


def filter_company(spark: SparkSession, d: str) -> DataFrame:
    return search.filter_company(_listings(spark, d), COMPANIES)


def filter_city(spark: SparkSession, d: str) -> DataFrame:
    return search.filter_city(_listings(spark, d), CITIES)


def filter_source(spark: SparkSession, d: str) -> DataFrame:
    boards = _t(spark, d, "job_boards").where(F.col("layout") == SOURCE_LAYOUT)
    chosen = sorted(r.name for r in boards.select("name").collect())
    return search.filter_source(_listings(spark, d), chosen)


def filter_technology(spark: SparkSession, d: str) -> DataFrame:
    return search.filter_technology(_listings(spark, d), FLAGSHIP_TECHNOLOGIES)


def filter_date_range(spark: SparkSession, d: str) -> DataFrame:
    return search.filter_date_range(_listings(spark, d), *DATE_RANGE)


def search_listings(spark: SparkSession, d: str) -> DataFrame:
    return search.search_listings(_listings(spark, d), SEARCH)


def count_results(spark: SparkSession, d: str) -> DataFrame:
    return search.count_results(search.search_listings(_listings(spark, d), SEARCH))


def sort_newest_first(spark: SparkSession, d: str) -> DataFrame:
    return search.sort_newest_first(_listings(spark, d))


def facet_values(spark: SparkSession, d: str) -> DataFrame:
    return search.facet_values(_listings(spark, d))


def sort_facets(spark: SparkSession, d: str) -> DataFrame:
    return search.sort_facets(search.facet_values(_listings(spark, d)))


def facet_technologies(spark: SparkSession, d: str) -> DataFrame:
    return search.facet_technologies(_listings(spark, d))


def date_bounds(spark: SparkSession, d: str) -> DataFrame:
    return search.date_bounds(_listings(spark, d))


def format_salary(spark: SparkSession, d: str) -> DataFrame:
    job = _t(spark, d, "job").select("salary_rs").distinct()
    return job.select("salary_rs", C.format_salary("salary_rs").alias("salary_label"))


def format_listing(spark: SparkSession, d: str) -> DataFrame:
    return search.format_listing(_listings(spark, d))


def search_page(spark: SparkSession, d: str) -> DataFrame:
    """The page with no criteria: the listing view is stored once, and each part of the page
    is made from it and stored beside it, for the page to read; returns the result rows."""
    root = fresh_folder(spark, "search_page")
    lake.write_parquet(_listings(spark, d), posixpath.join(root, "listings"))
    page = search.search_page(spark.read.parquet(posixpath.join(root, "listings")))
    for name, part in {"summary": page.bounds.crossJoin(page.count), "facets": page.facets,  # one row each
                       "technologies": page.technologies}.items():
        lake.write_parquet(part, posixpath.join(root, name))
    return page.results


def flagship_tech_search(spark: SparkSession, d: str) -> DataFrame:
    """Postings asking for Python or Spark, newest first, with company, city, salary and tags."""
    found = search.filter_technology(_listings(spark, d), FLAGSHIP_TECHNOLOGIES)
    return search.sort_newest_first(found).select(
        "dt", "job_id", "title", "company_name", "city_name", "salary_rs", "collecting_date",
        "tech_stack",
    )


# Reports.


def technology_demand(spark: SparkSession, d: str) -> DataFrame:
    """Listings per run date and technology, and their share of that day's listings."""
    t = ModelTables.read(spark, d)
    return trends.technology_demand(t.job, t.technology, t.job_technology)


def salary_by_technology(spark: SparkSession, d: str) -> DataFrame:
    """Known-salary listings and approximate median salary per technology and month."""
    t = ModelTables.read(spark, d)
    return trends.salary_by_technology(t.job, t.technology, t.job_technology)


def board_day_yield(spark: SparkSession, d: str) -> DataFrame:
    """Per board and run date: responses fetched, pages kept, cards extracted."""
    raw = _t(spark, d, "raw_pages")
    boards = _t(spark, d, "job_boards")
    postings = extract.extract_postings(pages.collect_day(raw, boards), boards)
    return trends.board_day_yield(raw, boards, postings)


def listing_changes(spark: SparkSession, d: str) -> DataFrame:
    """Per run date and job: new, continuing, or gone since the previous run date."""
    return trends.listing_changes(_t(spark, d, "job"))


def cross_post_groups(spark: SparkSession, d: str) -> DataFrame:
    """Postings merged by cross-board deduplication, with group size and the kept one."""
    return model.cross_post_groups(_normalized(spark, d))


def technology_pairs(spark: SparkSession, d: str) -> DataFrame:
    """Technologies asked for together, over all jobs ever listed."""
    shared_root(spark)
    t = ModelTables.read(spark, d)
    return trends.technology_pairs(t.job, t.technology, t.job_technology)


def market_report(spark: SparkSession, d: str) -> DataFrame:
    """Jobs and pay per month, by city, seniority and way of working, with all totals."""
    return trends.market_report(_t(spark, d, "job"), _t(spark, d, "city"))


def title_technologies(spark: SparkSession, d: str) -> DataFrame:
    """Technologies that the titles of jobs without tags name."""
    t = ModelTables.read(spark, d)
    return names.title_technologies(t.job, t.technology, t.job_technology)


def unify_companies(spark: SparkSession, d: str) -> DataFrame:
    """Every spelling of a company with the common name of all spellings like it."""
    return names.unify_companies(_t(spark, d, "parsed_postings"))


def link_vacancies(spark: SparkSession, d: str) -> DataFrame:
    """Every posting with the vacancy it advertises, over all boards and run dates."""
    return vacancies.link_vacancies(_required(spark, d))


def job_versions(spark: SparkSession, d: str) -> DataFrame:
    """The stored job history condensed into versions with validity dates."""
    return vacancies.job_versions(_t(spark, d, "job"))


# Health of stored data.


def audit_model(spark: SparkSession, d: str) -> DataFrame:
    """Per run date, rows of the stored model that fit no other and keys that are wrong."""
    return health.audit_model(**ModelTables.read(spark, d).as_dict())


def field_coverage(spark: SparkSession, d: str) -> DataFrame:
    """How often each board's postings fill each field, against earlier run dates."""
    return health.field_coverage(_t(spark, d, "parsed_postings"))
