"""Column functions against plain Python statements of the same rules, on random text."""

import datetime as dt
import re

import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import StringType, StructField, StructType

from talentlake.functions import columns as C

WS = " \t\n\x0b\x0c\r"
ALPHABET = "R$ 0123456789.,-|/()kKrRáíÍÊêjunioplsmdeJrSPaAçÇ%\t\n\x0b\xa0 "
TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=24)), min_size=1,
                 max_size=60)


def spark_map(spark, values, *cols):
    df = spark.createDataFrame([(v,) for v in values], StructType([StructField("v", StringType())]))
    return [tuple(r) for r in df.select(*[c("v") for c in cols]).collect()]


def py_salary(s):
    if s is None or s.strip(" ") == "":
        return None
    m = re.search(r"R\$?[ \t\n\x0b\x0c\r]*([0-9.,]+)", s)
    if not m:
        return None
    try:
        return float(m.group(1).replace(".", "").replace(",", "."))
    except ValueError:
        return None


def py_title(s):
    return None if s is None else re.sub(r"[ \t\n\x0b\x0c\r]+", " ", s).strip(" ")


REMOTE = r"remoto|remote|home[ \t\n\x0b\x0c\r]*office|anywhere|100%[ \t\n\x0b\x0c\r]*remote"


def py_city(s):
    if s is None or re.search(REMOTE, s.lower()):
        return None
    m = re.match(r"[^(\-|/]+", s)
    head = m.group(0) if m else ""
    return re.sub(r"[ \t\n\x0b\x0c\r]{2,}", " ", head).strip(" ")


def py_modality(s):
    if s is None:
        return None
    low = s.lower()
    if re.search(REMOTE, low):
        return "remoto"
    if re.search(r"h[ií]brido|hybrid|flex", low):
        return "hibrido"
    return "presencial"


def py_date(s):
    if s is None:
        return None
    m = re.fullmatch(r"[ \t\n\x0b\x0c\r]*([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[T ][^\n\r]*)?)?)?"
                     r"[ \t\n\x0b\x0c\r]*", s)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1))
    except ValueError:
        return None


def py_seniority(level, title):
    for text in (level, title):
        if text is None:
            continue
        low = text.lower()
        for label, words in C.SENIORITY_RULES:
            if regex.search(r"(?<![\p{L}\p{Nd}_])(" + "|".join(words) + r")(?![\p{L}\p{Nd}_])", low):
                return label
    return None


@settings(max_examples=25, deadline=None)
@given(TEXTS)
def test_salary_title_city_modality(spark, values):
    got = spark_map(spark, values, C.parse_salary, C.clean_title, C.extract_city,
                    C.classify_modality)
    want = [(py_salary(v), py_title(v), py_city(v), py_modality(v)) for v in values]
    assert got == want


DATES = st.lists(st.one_of(
    st.none(),
    st.text(alphabet="0123456789-T :/x\t\n", max_size=16),
    st.builds(lambda y, m, d, tail: f"{y}-{m}-{d}{tail}",
              st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32),
              st.sampled_from(["", "T10:00", " 12h", "x", " ", "\n"])),
), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(DATES)
def test_collecting_date(spark, values):
    got = [r[0] for r in spark_map(spark, values, C.parse_collecting_date)]
    assert got == [py_date(v) for v in values]


LEVELS = st.lists(st.tuples(
    st.one_of(st.none(), st.text(alphabet="jrplsmidenúêJRPLSÊÚ/ -_1.", max_size=14)),
    st.one_of(st.none(), st.text(alphabet="jrplsmidenúêJRPLSÊÚ/ -_1.aá", max_size=20)),
), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(LEVELS)
def test_seniority(spark, pairs):
    df = spark.createDataFrame(pairs, "level string, title string")
    got = [r[0] for r in df.select(C.classify_seniority("level", "title")).collect()]
    assert got == [py_seniority(a, b) for a, b in pairs]
