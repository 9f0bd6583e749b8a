"""Declared schemas of every layer.

Nothing is inferred on read: a day whose postings all lack salaries or tags, or a
file with no rows at all, still yields every column with its type.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_S = StringType()
_TAGS = ArrayType(StringType(), containsNull=True)

JOB_BOARDS = StructType(
    [
        StructField("name", _S),
        StructField("url", _S),
        StructField("max_pages", IntegerType()),
        StructField("layout", _S),
    ]
)

# One fetch response as it landed.
RAW_PAGES = StructType(
    [
        StructField("source", _S),
        StructField("page", IntegerType()),
        StructField("url", _S),
        StructField("status_code", IntegerType()),
        StructField("html", _S),
        StructField("collecting_date", _S),
        StructField("dt", DateType()),
        StructField("fetched_at", TimestampNTZType()),
    ]
)

RAW_PAGE_COLUMNS = [f.name for f in RAW_PAGES.fields]

# One posting as extracted from a card, before any cleaning.
POSTING_FIELDS = StructType(
    [
        StructField("title_raw", _S),
        StructField("company_raw", _S),
        StructField("location_raw", _S),
        StructField("salary_raw", _S),
        StructField("seniority_raw", _S),
        StructField("employment_type_raw", _S),
        StructField("tech_stack_raw", _TAGS),
        StructField("job_url_raw", _S),
        StructField("collecting_date_raw", _S),
        StructField("source", _S),
    ]
)

PARSED_POSTINGS = StructType(POSTING_FIELDS.fields + [StructField("dt", DateType())])
PARSED_POSTING_COLUMNS = [f.name for f in PARSED_POSTINGS.fields]

# Column order of postings as the extractors emit them (page kept for tracing).
EXTRACTED_POSTING_COLUMNS = [
    "source",
    "dt",
    "page",
    "title_raw",
    "company_raw",
    "location_raw",
    "salary_raw",
    "seniority_raw",
    "employment_type_raw",
    "tech_stack_raw",
    "job_url_raw",
    "collecting_date_raw",
]

NORMALIZED_POSTINGS = StructType(
    [
        StructField("company", _S),
        StructField("employment_type", _S),
        StructField("job_url", _S),
        StructField("source", _S),
        StructField("tech_stack", _TAGS),
        StructField("salary_rs", DoubleType()),
        StructField("title", _S),
        StructField("city", _S),
        StructField("modality", _S),
        StructField("collecting_date", DateType()),
        StructField("seniority", _S),
        StructField("job_id", _S),
        StructField("dt", DateType()),
    ]
)
NORMALIZED_POSTING_COLUMNS = [f.name for f in NORMALIZED_POSTINGS.fields]

# Stored normalized snapshot: the postings plus the board folder key.
SNAPSHOT_COLUMNS = [
    "company",
    "employment_type",
    "job_url",
    "source",
    "source_slug",
    "tech_stack",
    "salary_rs",
    "title",
    "city",
    "modality",
    "collecting_date",
    "seniority",
    "job_id",
    "dt",
]

JOB = StructType(
    [
        StructField("job_id", _S),
        StructField("company_id", _S),
        StructField("city_id", _S),
        StructField("employment_type", _S),
        StructField("job_url", _S),
        StructField("source", _S),
        StructField("salary_rs", DoubleType()),
        StructField("title", _S),
        StructField("modality", _S),
        StructField("collecting_date", DateType()),
        StructField("seniority", _S),
        StructField("dt", DateType()),
    ]
)
JOB_COLUMNS = [f.name for f in JOB.fields]

COMPANY = StructType(
    [StructField("company_name", _S), StructField("company_id", _S), StructField("dt", DateType())]
)
CITY = StructType(
    [StructField("city_name", _S), StructField("city_id", _S), StructField("dt", DateType())]
)
TECHNOLOGY = StructType(
    [
        StructField("technology_name", _S),
        StructField("technology_id", _S),
        StructField("dt", DateType()),
    ]
)
JOB_TECHNOLOGY = StructType(
    [StructField("job_id", _S), StructField("technology_id", _S), StructField("dt", DateType())]
)

MODEL_SCHEMAS = {
    "job": JOB,
    "company": COMPANY,
    "city": CITY,
    "technology": TECHNOLOGY,
    "job_technology": JOB_TECHNOLOGY,
}

LISTING_COLUMNS = JOB_COLUMNS + ["company_name", "city_name", "tech_stack"]
