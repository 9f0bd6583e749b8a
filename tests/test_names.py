"""Spellings of companies and technologies named in titles, on small invented rows."""

import datetime as dt

from talentlake.operators.names import title_technologies, unify_companies

DAY = dt.date(2026, 6, 1)


def test_spellings_of_one_company(spark):
    names = [" Ipê Labs", "IPE LABS", "Ipê Labs Ltda.", "Ipê Labs Ltda.", "Ipê Lab", "SA", "Casa S/A", "casa", "--", "***", None]
    got = {r.company_raw: (r.company, r.spellings, r.postings)
           for r in unify_companies(spark.createDataFrame([(n,) for n in names], "company_raw string")).collect()}
    labs = ("Ipê Labs Ltda.", 3, 4)
    assert got == {" Ipê Labs": labs, "IPE LABS": labs, "Ipê Labs Ltda.": labs, "Ipê Lab": ("Ipê Lab", 1, 1),
                   "SA": ("SA", 1, 1), "Casa S/A": ("Casa S/A", 2, 2), "casa": ("Casa S/A", 2, 2),
                   "--": ("--", 1, 1), "***": ("***", 1, 1)}


def test_titles_name_whole_technologies(spark):
    titles = {"a": "Dev PL/SQL", "b": "JavaScript e ASP.NET", "c": "(.NET) C++ ou c#", "d": "Java", "e": "... e mais", "f": None}
    techs = ["pl/sql", "sql", "java", "javascript", ".net", "c++", "c", "c#", "...", ""]
    job = spark.createDataFrame([(DAY, k, v) for k, v in titles.items()], "dt date, job_id string, title string")
    other_day = [(DAY + dt.timedelta(1), "x", "mais")]
    technology = spark.createDataFrame([(DAY, t, t) for t in techs] + other_day,
                                       "dt date, technology_id string, technology_name string")
    tags = spark.createDataFrame([(DAY, "d", "java")], "dt date, job_id string, technology_id string")
    got = sorted((r.job_id, r.technology_name) for r in title_technologies(job, technology, tags).collect())
    assert got == [("a", "pl/sql"), ("a", "sql"), ("b", "javascript"), ("c", ".net"), ("c", "c#"), ("c", "c++"), ("e", "...")]
