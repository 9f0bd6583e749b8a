"""Pages to records: selector-driven extraction and the three board layouts.

`extract_records` is the generic table function: each page row becomes zero or more
records, parsed in the task that read the page (no shuffle), with the page's other
columns carried along. Board layouts are plain selector specs; everything after the
element lookup (URL joining, icon routing, removing icon glyphs and '#') is native
column expressions.
"""

from __future__ import annotations

import functools
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from talentlake.functions import markup
from talentlake.operators.joins import broadcast_within
from talentlake.operators.pages import keep_ok_pages
from talentlake.schemas import EXTRACTED_POSTING_COLUMNS

# Ship the markup helper by value, so workers need not import this package.
cloudpickle.register_pickle_by_value(markup)


# Arrow batches handed to the parser are bounded in bytes as well as rows, since a page
# can be large; a session that sets its own bound keeps it.
ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 64 * 1024 * 1024

ICON_CARDS = "icon_cards"
LIST_ITEMS = "list_items"
HASHTAG_CARDS = "hashtag_cards"

# Card markup of each board layout: record selector and fields as
# (name, selector relative to the card or None for the card itself, mode, all matches).
LAYOUT_SPECS = {
    ICON_CARDS: {
        "record": "div.cell-list",
        "fields": [
            ("title", "h3", "spaced", False),
            ("href", "a", "attr:href", False),
            ("icon_html", "div.cell-list-content-icon span", "outer", True),
            ("icon_text", "div.cell-list-content-icon span", "tight", True),
            ("tags", "span.tag-list", "tight", True),
        ],
    },
    LIST_ITEMS: {
        "record": "li.vaga",
        "fields": [
            ("title", "h2.cargo a.link-detalhes-vaga", "spaced", False),
            ("href", "h2.cargo a.link-detalhes-vaga", "attr:href", False),
            ("company", "span.emprVaga", "tight", False),
            ("seniority", "span.nivelVaga", "tight", False),
            ("location", ".vaga-local", "spaced", False),
        ],
    },
    HASHTAG_CARDS: {
        "record": "div.vaga-card",
        "fields": [
            ("onclick", None, "attr:onclick", False),
            ("title", "h3.vaga-titulo", "spaced", False),
            ("company", "div.vaga-empresa", "spaced", False),
            ("location", "div.vaga-local", "spaced", False),
            ("employment_type", "i.fa-file-contract", "attr:title", False),
            ("salary", "div.vaga-salario", "spaced", False),
            ("tags", "div.vaga-hashtags a.hashtag", "tight", True),
        ],
    },
}

# Icon-labelled fields of icon cards, in priority order: a span goes to the first
# field whose icon name occurs in its markup; when several spans go to one field,
# the last one wins.
ICON_FIELDS = (
    ("company_raw", "fa-briefcase"),
    ("location_raw", "fa-map-marker-alt"),
    ("salary_raw", "fa-money-bill-alt"),
    ("seniority_raw", "fa-chart-bar"),
    ("employment_type_raw", "fa-file-alt"),
)
# Private-use icon glyphs that hashtag cards put before company and location.
COMPANY_GLYPH = "\uf1ad"
LOCATION_GLYPH = "\uf041"
# Marker of a script link in a card's onclick.
ONCLICK_MARKER = "window.location.href"


def _field_types(specs: Mapping[str, dict]) -> list[tuple[str, object]]:
    types: dict[str, object] = {}
    for spec in specs.values():
        for name, _sel, _mode, many in spec["fields"]:
            t = ArrayType(StringType()) if many else StringType()
            if types.setdefault(name, t) != t:
                raise ValueError(f"field {name} is both single and multi-valued")
    return list(types.items())


def extract_records(pages: DataFrame, specs: Mapping[str, dict] | dict,
                    html_col: str = "html", layout_col: str | None = None,
                    keep: Sequence[str] | None = None) -> DataFrame:
    """Each page row to zero or more records, one per element matching the spec.

    `specs` is one spec, or a mapping layout -> spec chosen per row by `layout_col`.
    Output: the `keep` columns of the page (default: all but the markup), `ordinal`
    (1-based position of the record within its page), then one column per field.
    Pages with null markup, an unknown layout or no match give no rows.
    """
    session = pages.sparkSession
    if session.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        session.conf.set(ARROW_BATCH_BYTES_CONF, str(ARROW_BATCH_BYTES))
    if layout_col is None:
        specs = {None: specs}
    keep = list(keep) if keep is not None else [c for c in pages.columns if c not in (html_col, layout_col)]
    fields = _field_types(specs)
    in_cols = keep + [html_col] + ([layout_col] if layout_col and layout_col not in keep else [])
    source = pages.select(*in_cols)
    kept_fields = [f for f in source.schema.fields if f.name in keep]
    out_schema = StructType(
        kept_fields
        + [StructField("ordinal", IntegerType())]
        + [StructField(n, t) for n, t in fields]
    )
    run = functools.partial(
        markup.extract_arrow_batches,
        specs={k: dict(v) for k, v in specs.items()},
        html_col=html_col,
        layout_col=layout_col,
        keep=keep,
        fields=[(n, isinstance(t, ArrayType)) for n, t in fields],
    )
    return source.mapInArrow(run, out_schema)


def site_root(url) -> F.Column:
    """Scheme and host of a URL, e.g. 'https://www.example.com'."""
    return F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*)", 1)


def _icon_field(position: int) -> F.Column:
    name = ICON_FIELDS[position][1]
    earlier = [n for _f, n in ICON_FIELDS[:position]]
    spans = F.arrays_zip(F.col("icon_html").alias("h"), F.col("icon_text").alias("t"))

    def owned(s):
        cond = s["h"].contains(name)
        for other in earlier:
            cond = cond & ~s["h"].contains(other)
        return cond

    return F.try_element_at(F.filter(spans, owned), F.lit(-1))["t"]


def _remove(c: F.Column, chars: str) -> F.Column:
    return F.translate(c, chars, "")


def posting_columns(records: DataFrame) -> DataFrame:
    """Board-layout records (with `layout` and `root`) to the parsed-posting columns."""
    layout = F.col("layout")
    root = F.col("root")
    icon = layout == ICON_CARDS
    lst = layout == LIST_ITEMS
    tag = layout == HASHTAG_CARDS
    no_tags = F.array().cast("array<string>")
    onclick = F.col("onclick")
    onclick_url = F.when(
        onclick.contains(ONCLICK_MARKER) & onclick.contains("'"),
        F.concat(root, F.lit("/"), F.regexp_extract(onclick, r"'([^']*)", 1)),
    )
    fields = {
        "title_raw": F.col("title"),
        "company_raw": F.when(icon, _icon_field(0)).when(lst, F.col("company"))
        .when(tag, _remove(F.col("company"), COMPANY_GLYPH)),
        "location_raw": F.when(icon, _icon_field(1)).when(lst, F.col("location"))
        .when(tag, _remove(F.col("location"), LOCATION_GLYPH)),
        "salary_raw": F.when(icon, _icon_field(2)).when(tag, F.col("salary")),
        "seniority_raw": F.when(icon, _icon_field(3)).when(lst, F.col("seniority")),
        "employment_type_raw": F.when(icon, _icon_field(4)).when(tag, F.col("employment_type")),
        "tech_stack_raw": F.when(icon, F.coalesce(F.col("tags"), no_tags))
        .when(lst, no_tags)
        .when(tag, F.transform(F.coalesce(F.col("tags"), no_tags), lambda t: _remove(t, "#"))),
        "job_url_raw": F.when(tag, onclick_url).otherwise(F.concat(root, F.col("href"))),
        "collecting_date_raw": F.col("collecting_date"),
    }
    return records.select(
        "source", "dt", "page", *[fields[c].alias(c) for c in EXTRACTED_POSTING_COLUMNS[3:]]
    )


def board_pages(pages: DataFrame, boards: DataFrame, layouts: Sequence[str] | None = None) -> DataFrame:
    """Status-200 pages of registry boards, with the board's layout and site root.

    The registry has one row per board, so the join adds two small columns to each
    page; pages of unknown boards drop out here, before any parsing.
    """
    reg = boards.select(F.col("name").alias("source"), "layout", site_root(F.col("url")).alias("root"))
    if layouts is not None:
        reg = reg.where(F.col("layout").isin(list(layouts)))
    reg = broadcast_within(reg)
    return keep_ok_pages(pages).join(reg, "source", "inner").select(
        "source", "dt", "page", "collecting_date", "layout", "root", "html"
    )


def extract_postings(pages: DataFrame, boards: DataFrame,
                     layouts: Sequence[str] | None = None) -> DataFrame:
    """Every status-200 page, parsed by its own board's layout, in one pass.

    `layouts` narrows to boards of the given layouts. Failed pages, pages of boards
    missing from the registry and pages without cards give no rows.
    """
    routed = board_pages(pages, boards, layouts)
    records = extract_records(routed, LAYOUT_SPECS, layout_col="layout",
                              keep=["source", "dt", "page", "collecting_date", "layout", "root"])
    return posting_columns(records)


# Generic records for navigation links: (text, href) of every `nav li a`.
NAV_LINKS_SPEC = {
    "record": "nav li a",
    "fields": [("text", None, "spaced", False), ("href", None, "attr:href", False)],
}


def nav_links(pages: DataFrame) -> DataFrame:
    """Every link inside a list item of a navigation block, in document order."""
    return extract_records(pages, NAV_LINKS_SPEC, keep=["page_id"]).select(
        "page_id", "ordinal", "text", "href"
    )
