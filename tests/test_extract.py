"""Card extraction on hand-built pages, including malformed markup.

All boards, companies and postings below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from talentlake.operators import extract
from talentlake.schemas import EXTRACTED_POSTING_COLUMNS, JOB_BOARDS, RAW_PAGES

DAY = dt.date(2026, 11, 20)
FETCHED = dt.datetime(2026, 11, 20, 10, 0, 0, 123456)

ICON_PAGE = """<html><head><script>var s = "<div class='cell-list'>x</div>";</script></head><body>
<!-- <div class="cell-list"><h3>commented out</h3></div> -->
<div class="cell-list"><a href="/vaga/1"><h3>Dev <b>Python</b>  Sr</h3>
 <div class="cell-list-content-icon">
  <span><i class="fa fa-briefcase"></i>Acme &amp; Co</span>
  <span><i class="fas fa-map-marker-alt"></i> São Paulo - SP </span>
  <span><i class="far fa-money-bill-alt"></i>R$ 5.000</span>
  <span><i class="far fa-chart-bar"></i>Sênior</span>
  <span><i class="far fa-file-alt"></i>CLT</span>
  <span><i class="fa fa-briefcase"></i>Second <em>Company</em></span>
 </div>
 <span class="tag-list">Python</span><span class="tag-list"> Spark <br> SQL</span>
</a></div>
<div class="cell-list"><h3>No link</h3><div class="cell-list-content-icon"></div></div>
<div class="cell-list"><a><h3></h3></a></div>
</body></html>"""

LIST_PAGE = """<ul class="lista">
<li class="vaga"><h2 class="cargo"><a class="link-detalhes-vaga" href="/vagas/v1/x">Analista  de BI <span class="badge">Nova</span></a></h2>
<span class="emprVaga">
  Beta <b>Ltda</b>
</span><span class="nivelVaga"> Pleno </span><div class="vaga-local"><span>Recife (PE)</span></div>
<li class="vaga"><h2 class="cargo"><span>no link</span></h2><span class="vaga-local">Remoto</span>
<li class="vaga"><h2 class="cargo"><a class="link-detalhes-vaga">Sem href</a></h2>
</ul>
<ul><li class="vaga"><p>para</p><div class="vaga-local">Natal</div></li></ul>"""

HASH_PAGE = """<section>
<div class="vaga-card" onclick="window.location.href='vaga/7'"><h3 class="vaga-titulo">Dev C#</h3>
<div class="vaga-empresa">&#xF1AD; Gama</div><div class="vaga-local">&#xF041;Remoto</div>
<i class="fas fa-file-contract" title="PJ"></i><div class="vaga-salario">R$ 9.000</div>
<div class="vaga-hashtags"><a class="hashtag">#C#</a><a class="hashtag">#sql</a></div></div>
<div class="vaga-card" onclick="window.location.href=vaga/8"><h3 class="vaga-titulo">Sem aspas</h3></div>
<div class="vaga-card" onclick="abrirVaga('9')"><h3 class="vaga-titulo">Outro</h3></div>
<div class="vaga-card"><h3 class="vaga-titulo">Sem onclick</h3><div class="vaga-local"></div></div>
</section>"""

NAV_PAGE = """<nav><ul><li><a href="/">Início</a></li><li><a href="/e?a=1&amp;b=2">Empresas &amp; vagas</a>
<li><a>Sem href</a><li><span><a href="/x">  Deep
 link </a></span></ul></nav>
<ul><li><a href="/out">Fora</a></li></ul><nav><a href="/nolist">Sem li</a></nav>"""


def boards(spark):
    return spark.createDataFrame(
        [
            ("Icon Board", "https://www.icon.example/vagas/page/", 2, "icon_cards"),
            ("List.Board", "https://list.example/jobs?p=", None, "list_items"),
            ("Hash Board", "http://hash.example:8080/x/", 1, "hashtag_cards"),
        ],
        JOB_BOARDS,
    )


def pages(spark):
    rows = [
        ("Icon Board", 1, "u1", 200, ICON_PAGE, "2026-11-20", DAY, FETCHED),
        ("Icon Board", 2, "u2", 503, ICON_PAGE, "2026-11-20", DAY, FETCHED),
        ("List.Board", None, "u3", 200, LIST_PAGE, "2026-11-21", DAY, FETCHED),
        ("Hash Board", 1, "u4", 200, HASH_PAGE, "2026-11-20", DAY, FETCHED),
        ("Hash Board", 1, "u4", 200, None, "2026-11-20", DAY, FETCHED),
        ("Unknown Board", 1, "u5", 200, ICON_PAGE, "2026-11-20", DAY, FETCHED),
        ("Icon Board", 3, "u6", 200, "<div class='cell-list'><h3>broken <b>", "2026-11-20", DAY,
         FETCHED),
    ]
    return spark.createDataFrame(rows, RAW_PAGES)


def by_title(rows):
    return {r.title_raw: r for r in rows}


def test_icon_cards(spark):
    got = extract.extract_postings(pages(spark), boards(spark), [extract.ICON_CARDS])
    assert got.columns == EXTRACTED_POSTING_COLUMNS
    rows = by_title(got.collect())
    assert set(rows) == {"Dev Python Sr", "No link", "", "broken"}
    r = rows["Dev Python Sr"]
    assert r.company_raw == "SecondCompany"
    assert r.location_raw == "São Paulo - SP"
    assert (r.salary_raw, r.seniority_raw, r.employment_type_raw) == ("R$ 5.000", "Sênior", "CLT")
    assert r.tech_stack_raw == ["Python", "SparkSQL"]
    assert r.job_url_raw == "https://www.icon.example/vaga/1"
    assert (r.source, r.dt, r.page, r.collecting_date_raw) == ("Icon Board", DAY, 1, "2026-11-20")
    empty = rows[""]
    assert empty.job_url_raw is None and empty.company_raw is None and empty.tech_stack_raw == []
    assert rows["No link"].job_url_raw is None


def test_list_items(spark):
    got = extract.extract_postings(pages(spark), boards(spark), [extract.LIST_ITEMS]).collect()
    assert len(got) == 4
    rows = by_title(got)
    r = rows["Analista  de BI Nova"]
    assert (r.company_raw, r.seniority_raw, r.location_raw) == ("BetaLtda", "Pleno", "Recife (PE)")
    assert r.job_url_raw == "https://list.example/vagas/v1/x"
    assert (r.salary_raw, r.employment_type_raw, r.tech_stack_raw) == (None, None, [])
    assert r.page is None
    assert rows[None].location_raw in ("Remoto", "Natal")
    assert rows["Sem href"].job_url_raw is None


def test_hashtag_cards(spark):
    got = extract.extract_postings(pages(spark), boards(spark), [extract.HASHTAG_CARDS]).collect()
    rows = by_title(got)
    assert set(rows) == {"Dev C#", "Sem aspas", "Outro", "Sem onclick"}
    r = rows["Dev C#"]
    assert r.company_raw == " Gama" and r.location_raw == "Remoto"
    assert r.job_url_raw == "http://hash.example:8080/vaga/7"
    assert (r.employment_type_raw, r.salary_raw, r.seniority_raw) == ("PJ", "R$ 9.000", None)
    assert r.tech_stack_raw == ["C", "sql"]
    assert rows["Sem aspas"].job_url_raw is None
    assert rows["Outro"].job_url_raw is None
    assert rows["Sem onclick"].location_raw == "" and rows["Sem onclick"].tech_stack_raw == []


def test_one_pass_equals_union_of_layouts(spark):
    every = extract.extract_postings(pages(spark), boards(spark)).collect()
    parts = []
    for layout in (extract.ICON_CARDS, extract.LIST_ITEMS, extract.HASHTAG_CARDS):
        parts += extract.extract_postings(pages(spark), boards(spark), [layout]).collect()
    assert sorted(map(repr, every)) == sorted(map(repr, parts))
    assert all(r.source != "Unknown Board" for r in every)


def test_nav_links(spark):
    df = spark.createDataFrame([Row(page_id=1, url="x", html=NAV_PAGE),
                                Row(page_id=2, url="y", html=None)])
    got = [tuple(r) for r in extract.nav_links(df).collect()]
    assert got == [
        (1, 1, "Início", "/"),
        (1, 2, "Empresas & vagas", "/e?a=1&b=2"),
        (1, 3, "Sem href", None),
        (1, 4, "Deep\n link", "/x"),
    ]


def test_sql_table_function_matches_dataframe_extraction(spark):
    import json

    from talentlake.functions.sql_functions import register_sql_functions

    register_sql_functions(spark)
    df = spark.createDataFrame([Row(page_id=1, url="x", html=NAV_PAGE),
                                Row(page_id=2, url="y", html=None)])
    df.createOrReplaceTempView("nav_pages_for_test")
    fields = json.dumps([["text", None, "spaced", False], ["href", None, "attr:href", False]])
    got = spark.sql(
        "SELECT p.page_id, r.ordinal, r.fields['text'] AS text, r.fields['href'] AS href "
        "FROM nav_pages_for_test p, "
        f"LATERAL extract_records(p.html, 'nav li a', '{fields}') r"
    ).collect()
    want = extract.nav_links(df).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


@pytest.mark.parametrize("markup, text, href", [
    ("<a href='x'>foo<!-- c -->bar</a>", "foo bar", "x"),
    ("<a href=/jobs/>Jobs</a>", "Jobs", "/jobs/"),
    ("<a href>Jobs</a>", "Jobs", ""),
    ("<a>Jobs</a>", "Jobs", None),
    ("<a href=\"a\"title=\"b\">Jobs</a>", "Jobs", "a"),
])
def test_lenient_links(spark, markup, text, href):
    pages = spark.createDataFrame([(1, f"<nav><ul><li>{markup}</li></ul></nav>")], "page_id long, html string")
    row = extract.nav_links(pages).first()
    assert (row.text, row.href) == (text, href)
