"""Names in free text: spellings of one company, and technologies that a title names."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Legal forms of companies, as they end a name without accents and punctuation.
LEGAL_FORM = r" (ltda|s a|sa|me)$"


def _without_accents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add `plain`, the lower-cased spelling without combining marks."""
    for batch in batches:
        decomposed = pc.utf8_normalize(pc.utf8_lower(batch["company_raw"]), form="NFD")
        yield batch.append_column("plain", pc.replace_substring_regex(decomposed, r"\p{M}", ""))


def unify_companies(postings: DataFrame) -> DataFrame:
    """One row per spelling of a company, with the common name of all spellings like it.

    Spellings are alike if only case, accents, punctuation, white space or one legal form
    at the end differ; one without letters and digits is like no other. The common name is
    the most frequent spelling, on a tie the first by code point. `spellings` and `postings`
    describe all that are alike. Postings without a company count nowhere.

    Postings are counted by spelling first, so a company of very many postings is a few rows.
    """
    counted = postings.where(F.col("company_raw").isNotNull()).groupBy("company_raw").agg(F.count("*").alias("n"))
    plain = counted.mapInArrow(_without_accents, "company_raw string, n long, plain string")
    spaced = F.trim(F.regexp_replace("plain", r"[^\p{L}\p{Nd}]+", " "))
    cores = plain.withColumn("core", F.regexp_replace(spaced, LEGAL_FORM, ""))
    alike = Window.partitionBy("core", F.when(F.col("core") == "", F.col("company_raw")))
    name = F.first("company_raw").over(alike.orderBy(F.desc("n"), "company_raw"))
    return cores.select(
        "company_raw", F.regexp_replace(name, r"(?U)^\s+|\s+$", "").alias("company"),
        F.count("*").over(alike).alias("spellings"), F.sum("n").over(alike).alias("postings"))


NAME_CHARACTERS = r"[\p{L}\p{Nd}+#]"


def title_technologies(job: DataFrame, technology: DataFrame, job_technology: DataFrame) -> DataFrame:
    """Technologies of the same run date that the titles of jobs without tags name.

    A title names a technology if it contains the whole name, ignoring case, and no letter,
    digit, '+' or '#' adjoins it there: 'JavaScript' doesn't name 'java'.

    The first run of such characters in a name is then also a whole run in the title, so
    titles and names meet in an equality join on it. Names without any meet all titles.
    """
    untagged = job.join(job_technology, ["dt", "job_id"], "left_anti").select("dt", "job_id", F.lower("title").alias("title"))
    runs = F.regexp_extract_all("title", F.lit(f"{NAME_CHARACTERS}+"), F.lit(0))
    titles = untagged.withColumn("run", F.explode(F.array_distinct(F.concat(runs, F.array(F.lit(""))))))
    names = technology.where("technology_name != ''").select(
        "dt", "technology_id", "technology_name",
        F.regexp_extract(F.lower("technology_name"), f"{NAME_CHARACTERS}+", 0).alias("run"))
    # A name in lower case can't hold the \E that ends the quotation.
    whole_name = F.concat(F.lit(rf"(?<!{NAME_CHARACTERS})\Q"), F.lower("technology_name"), F.lit(rf"\E(?!{NAME_CHARACTERS})"))
    return titles.join(names, ["dt", "run"]).where(F.regexp_like("title", whole_name)).select(
        "dt", "job_id", "technology_id", "technology_name")
