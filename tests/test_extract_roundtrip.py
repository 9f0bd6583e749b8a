"""Postings rendered as board markup and extracted back, for random field values.

The postings, boards and sites are made up for the test.
"""

import datetime as dt
import html

from hypothesis import given, settings
from hypothesis import strategies as st

from talentlake.operators import extract
from talentlake.schemas import JOB_BOARDS, RAW_PAGES

DAY = dt.date(2026, 11, 20)
AT = dt.datetime(2026, 11, 20, 8, 0)
TEXT = st.one_of(st.none(), st.text(alphabet="ab Z9&<>\"'é#$.,-/()\t", max_size=12))
TAGS = st.lists(st.text(alphabet="abC#+. ", min_size=0, max_size=6), max_size=4)
POSTINGS = st.lists(
    st.fixed_dictionaries({
        "title": TEXT, "company": TEXT, "location": TEXT, "salary": TEXT, "level": TEXT,
        "contract": TEXT, "tags": TAGS, "key": st.integers(1, 10**6),
    }),
    min_size=1, max_size=6,
)


def esc(s):
    return html.escape(s, quote=False)


def stripped(s):
    return None if s is None else s.strip()


def icon_card(p):
    spans = ""
    for icon, field in (("fa fa-briefcase", "company"), ("fas fa-map-marker-alt", "location"),
                        ("far fa-money-bill-alt", "salary"), ("far fa-chart-bar", "level"),
                        ("far fa-file-alt", "contract")):
        if p[field] is not None:
            spans += f'<span><i class="{icon}"></i>{esc(p[field])}</span>'
    title = "" if p["title"] is None else f"<h3>{esc(p['title'])}</h3>"
    tags = "".join(f'<span class="tag-list">{esc(t)}</span>' for t in p["tags"])
    return (f'<div class="cell-list"><a href="/vaga/{p["key"]}">{title}'
            f'<div class="cell-list-content-icon">{spans}</div>{tags}</a></div>\n')


def list_item(p):
    link = ("" if p["title"] is None else
            f'<a class="link-detalhes-vaga" href="/vagas/v{p["key"]}">{esc(p["title"])}</a>')
    parts = [f'<h2 class="cargo">{link}</h2>']
    if p["company"] is not None:
        parts.append(f'<span class="emprVaga">{esc(p["company"])}</span>')
    if p["level"] is not None:
        parts.append(f'<span class="nivelVaga">{esc(p["level"])}</span>')
    if p["location"] is not None:
        parts.append(f'<div class="vaga-local">{esc(p["location"])}</div>')
    return '<li class="vaga">' + "".join(parts) + "\n"


def hashtag_card(p):
    parts = []
    if p["title"] is not None:
        parts.append(f'<h3 class="vaga-titulo">{esc(p["title"])}</h3>')
    if p["company"] is not None:
        parts.append(f'<div class="vaga-empresa">&#xF1AD; {esc(p["company"])}</div>')
    if p["location"] is not None:
        parts.append(f'<div class="vaga-local">&#xF041;{esc(p["location"])}</div>')
    if p["contract"] is not None:
        parts.append(f'<i class="fas fa-file-contract" title="{html.escape(p["contract"])}"></i>')
    if p["salary"] is not None:
        parts.append(f'<div class="vaga-salario">{esc(p["salary"])}</div>')
    tags = "".join(f'<a class="hashtag">#{esc(t)}</a>' for t in p["tags"])
    parts.append(f'<div class="vaga-hashtags">{tags}</div>')
    onclick = f"window.location.href='vaga/{p['key']}'"
    return f'<div class="vaga-card" onclick="{onclick}">' + "".join(parts) + "</div>\n"


def expected(layout, p):
    if layout == "icon_cards":
        return (stripped(p["title"]) if p["title"] is not None else None,
                stripped(p["company"]), stripped(p["location"]), stripped(p["salary"]),
                stripped(p["level"]), stripped(p["contract"]),
                [t.strip() for t in p["tags"]], f"https://icon.example/vaga/{p['key']}")
    if layout == "list_items":
        return (stripped(p["title"]), stripped(p["company"]), stripped(p["location"]), None,
                stripped(p["level"]), None, [],
                None if p["title"] is None else f"https://list.example/vagas/v{p['key']}")
    company = None if p["company"] is None else ("\uf1ad " + p["company"]).strip().replace("\uf1ad", "")
    location = None if p["location"] is None else ("\uf041" + p["location"]).strip().replace("\uf041", "")
    return (stripped(p["title"]), company, location, stripped(p["salary"]), None, p["contract"],
            [("#" + t).strip().replace("#", "") for t in p["tags"]],
            f"https://hash.example/vaga/{p['key']}")


RENDER = {"icon_cards": icon_card, "list_items": list_item, "hashtag_cards": hashtag_card}
BOARDS = [("Icon", "https://icon.example/jobs/", 1, "icon_cards"),
          ("List", "https://list.example/jobs/", 1, "list_items"),
          ("Hash", "https://hash.example/jobs/", 1, "hashtag_cards")]


@settings(max_examples=12, deadline=None)
@given(POSTINGS)
def test_render_then_extract(spark, postings):
    boards = spark.createDataFrame(BOARDS, JOB_BOARDS)
    rows = []
    for name, _url, _n, layout in BOARDS:
        body = "".join(RENDER[layout](p) for p in postings)
        page = f"<html><body><!-- cards --><ul>{body}</ul></body></html>"
        rows.append((name, 1, "u", 200, page, "2026-11-20", DAY, AT))
    got = extract.extract_postings(spark.createDataFrame(rows, RAW_PAGES), boards).collect()
    layout_of = {name: layout for name, _u, _n, layout in BOARDS}
    have = sorted(
        (r.source, repr((r.title_raw, r.company_raw, r.location_raw, r.salary_raw, r.seniority_raw,
                         r.employment_type_raw, list(r.tech_stack_raw), r.job_url_raw)))
        for r in got
    )
    want = sorted((name, repr(expected(layout_of[name], p)))
                  for name, _u, _n, _l in BOARDS for p in postings)
    assert have == want
