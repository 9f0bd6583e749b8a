"""Value rules of the column functions, on hand-picked inputs including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from talentlake.functions import columns as C


def one_column(spark, values, dtype=StringType()):
    return spark.createDataFrame([(v,) for v in values], StructType([StructField("v", dtype)]))


def mapped(spark, values, fn, dtype=StringType()):
    rows = one_column(spark, values, dtype).select("v", fn("v").alias("out")).collect()
    return {r.v if not isinstance(r.v, list) else tuple(r.v): r.out for r in rows}


SALARIES = {
    "R$ 5.000,50": 5000.5,
    "Até R$8.000": 8000.0,
    "R$ 3.000 a R$ 5.000": 3000.0,
    "R$ 1500.50": 150050.0,
    "R$ 5k": 5.0,
    "EUR 4.000": 4000.0,
    None: None,
    "": None,
    "   ": None,
    "A combinar": None,
    "US$ 4.000": None,
    "r$ 900": None,
    "R$ 1,000,000": None,
    "R$ ,50": 0.5,
}


def test_parse_salary(spark):
    assert mapped(spark, list(SALARIES), C.parse_salary) == SALARIES


LOCATIONS = {
    None: (None, None),
    "100% Home Office": (None, "remoto"),
    "Híbrido ou remoto": (None, "remoto"),
    "São Paulo - SP": ("São Paulo", "presencial"),
    "Curitiba (Híbrido)": ("Curitiba", "hibrido"),
    "Embu-Guaçu / SP": ("Embu", "presencial"),
    "Recife, PE": ("Recife, PE", "presencial"),
    "Híbrido": ("Híbrido", "hibrido"),
    "Vaga remota": ("Vaga remota", "presencial"),
    "(Recife)": ("", "presencial"),
    "": ("", "presencial"),
    "Porto   Alegre | RS": ("Porto Alegre", "presencial"),
    "Campo Flex": ("Campo Flex", "hibrido"),
    "ANYWHERE": (None, "remoto"),
}


def test_city_and_modality(spark):
    city = mapped(spark, list(LOCATIONS), C.extract_city)
    modality = mapped(spark, list(LOCATIONS), C.classify_modality)
    assert {k: (city[k], modality[k]) for k in LOCATIONS} == LOCATIONS


SENIORITY = [
    ("Sênior", "Dev Jr", "Senior"),
    ("Sênior/Pleno", "Dev", "Pleno"),
    ("Estágio", "Dev Jr.", "Junior"),
    (None, "Analista PL/SQL Sênior", "Pleno"),
    (None, "SRE Middleware", None),
    ("JÚNIOR", None, "Junior"),
    (None, "Engenheiro Sr", "Senior"),
    (None, "Desenvolvedor Júnior", "Junior"),
    ("Mid-level", "x", "Pleno"),
    (None, "Srta Analista", None),
    (None, None, None),
    ("", "", None),
]


def test_classify_seniority(spark):
    df = spark.createDataFrame(SENIORITY, "level string, title string, want string")
    got = df.select("want", C.classify_seniority("level", "title").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


TITLES = {
    "  Dev \t Python\n Sr ": "Dev Python Sr",
    "A  B": "A  B",
    "\u000b x \f": "x",
    "   ": "",
    None: None,
}


def test_clean_title(spark):
    assert mapped(spark, list(TITLES), C.clean_title) == TITLES


DATES = {
    "2026-10-02": dt.date(2026, 10, 2),
    "2026-9-5": dt.date(2026, 9, 5),
    " 2026-10-02 ": dt.date(2026, 10, 2),
    "2026-10-02T10:00:00": dt.date(2026, 10, 2),
    "2026-10": dt.date(2026, 10, 1),
    "2026": dt.date(2026, 1, 1),
    "2026-11-31": None,
    "2026/10/02": None,
    "31/10/2026": None,
    "ontem": None,
    "": None,
    None: None,
    "+2026-10-02": None,
}


def test_parse_collecting_date(spark):
    assert mapped(spark, list(DATES), C.parse_collecting_date) == DATES


TAGS = [
    (["Go", "go", "Go"], ["Go", "go"], ["go"]),
    ([], None, None),
    (None, None, None),
    (["Python", " Python", "python", None, None], ["Python", " Python", "python", None],
     ["python", " python", None]),
]


def test_tag_cleaning_and_folding(spark):
    schema = StructType([StructField("v", ArrayType(StringType()))])
    df = spark.createDataFrame([(t[0],) for t in TAGS], schema)
    rows = df.select(C.clean_tech_stack("v").alias("c"),
                     C.fold_tech_case(C.clean_tech_stack("v")).alias("f")).collect()
    assert [(r.c, r.f) for r in rows] == [(t[1], t[2]) for t in TAGS]


SALARY_LABELS = {
    5000.5: "R$ 5.000,50",
    8000.0: "R$ 8.000,00",
    150050.0: "R$ 150.050,00",
    5.0: "R$ 5,00",
    0.125: "R$ 0,12",
    -1234.5: "R$ -1.234,50",
    None: "Não informado",
}


def test_format_salary(spark):
    assert mapped(spark, list(SALARY_LABELS), C.format_salary, DoubleType()) == SALARY_LABELS


def test_hashes(spark):
    import hashlib

    df = spark.createDataFrame(
        [("Dev", "Acme", None, "u"), (None, None, None, None), ("Dev", "", None, None)],
        "t string, c string, ci string, u string",
    )
    got = [r.h for r in df.select(C.job_fingerprint("t", "c", "ci", "u").alias("h")).collect()]
    want = [
        hashlib.sha256("Dev||Acme||u".encode()).hexdigest(),
        hashlib.sha256(b"").hexdigest(),
        hashlib.sha256("Dev||".encode()).hexdigest(),
    ]
    assert got == want
    keys = df.select(C.surrogate_key("c").alias("k")).collect()
    assert keys[0].k == hashlib.sha256(b"Acme").hexdigest() and keys[1].k is None


@pytest.mark.parametrize("name,slug", [("Código.tec 00000", "códigotec 00000"),
                                       ("Vagas.com", "vagascom"), ("ÓTIMO.Job", "ótimojob")])
def test_source_slug(spark, name, slug):
    assert one_column(spark, [name]).select(C.source_slug("v")).first()[0] == slug


def test_labels(spark):
    df = spark.createDataFrame([("", None, ["b", None, "a"], dt.date(2026, 6, 5))],
                               "c string, e string, t array<string>, d date")
    r = df.select(C.label_or("c", "X").alias("c"), C.label_or("e", "Y").alias("e"),
                  C.join_tags("t").alias("t"), C.format_date("d").alias("d"),
                  C.join_tags(F.array().cast("array<string>")).alias("empty")).first()
    assert (r.c, r.e, r.t, r.d, r.empty) == ("X", "Y", "b, a", "05/06/2026", "")


def test_short_id_keeps_every_key_apart(spark):
    keys = ["00ff", "00FF", "0ff", "zz", "", "h", "ção", None, "ab" * 32]
    got = spark.createDataFrame([(k,) for k in keys], "k string").select("k", C.short_id("k").alias("short")).select(
        "k", "short", C.long_id("short").alias("back")).collect()
    assert all(r.k == r.back for r in got)
    assert len({r.short and bytes(r.short) for r in got}) == len(keys)
    assert max(len(r.short) for r in got if r.short) == 33
