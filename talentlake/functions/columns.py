"""Column expressions for cleaning and labelling postings.

Every function maps Columns to a Column, so the work stays inside Spark's generated
code and runs wherever the rows are; nothing here reads data or the clock.
Columns may be given as names or Column objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns and labels that define the normalized values (Java regular expressions).
# Salary: optional "R$", then the first run of digits, dots and commas.
SALARY_AMOUNT_PATTERN = r"R\$?\s*([\d.,]+)"
# City: the text before the first parenthesis, hyphen, bar or slash.
CITY_PATTERN = r"^([^(\-\|\/]+)"
# Work arrangement, matched on the lower-cased location, first rule wins.
REMOTE_PATTERN = r"remoto|remote|home\s*office|anywhere|100%\s*remote"
HYBRID_PATTERN = r"h[ií]brido|hybrid|flex"
ONSITE_PATTERN = r"presencial|on[-\s]?site|in[-\s]?office"
MODALITY_RULES = (
    ("remoto", REMOTE_PATTERN),
    ("hibrido", HYBRID_PATTERN),
    ("presencial", ONSITE_PATTERN),
)
MODALITY_DEFAULT = "presencial"
# Seniority words, matched as whole words on lower-cased text, first rule wins.
SENIORITY_RULES = (
    ("Junior", ("jr", "júnior", "junior")),
    ("Pleno", ("pl", "pleno", "mid", "middle")),
    ("Senior", ("sr", "sênior", "senior")),
)
# Report labels.
UNKNOWN_LABEL = "Não informado"
REMOTE_CITY_LABEL = "Remoto"
CURRENCY_PREFIX = "R$ "
DATE_LABEL_FORMAT = "dd/MM/yyyy"

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
_WS = r"[ \t\n\x0B\f\r]"
# A word boundary that treats letters of any script, decimal digits and "_" as word
# characters, so "júnior" is a word and "PL/SQL" holds "pl".
_WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_slug(name: str | Column) -> Column:
    """Board display name to folder key: lower-cased, every dot removed."""
    return F.translate(F.lower(_col(name)), ".", "")


def clean_tech_stack(tags: str | Column) -> Column:
    """Null or empty list gives null; otherwise later repeats are dropped, exactly."""
    t = _col(tags)
    return F.when(F.size(t) > 0, F.array_distinct(t))


def fold_tech_case(tags: str | Column) -> Column:
    """Lower-case each tag and drop the repeats that creates; null stays null."""
    return F.array_distinct(F.transform(_col(tags), F.lower))


def parse_salary(text: str | Column) -> Column:
    """First amount in reais, Brazilian notation: dots group thousands, comma is decimal.

    Null or blank text, no match, or a figure that is not a number gives null.
    """
    t = _col(text)
    amount = F.regexp_extract(t, SALARY_AMOUNT_PATTERN, 1)
    plain = F.translate(F.translate(amount, ".", ""), ",", ".")
    return F.when(F.trim(t) != "", plain.try_cast("double"))


def clean_title(text: str | Column) -> Column:
    """Collapse runs of ASCII whitespace to one space and trim spaces."""
    return F.trim(F.regexp_replace(_col(text), _WS + "+", " "))


def _is_remote(location: Column) -> Column:
    return F.lower(location).rlike(REMOTE_PATTERN)


def extract_city(location: str | Column) -> Column:
    """Leading part of a location, or null when the location is null or remote."""
    loc = _col(location)
    head = F.regexp_extract(loc, CITY_PATTERN, 1)
    city = F.trim(F.regexp_replace(head, _WS + "{2,}", " "))
    return F.when(loc.isNotNull() & ~_is_remote(loc), city)


def classify_modality(location: str | Column) -> Column:
    """'remoto', 'hibrido' or 'presencial' from the location; null for null."""
    loc = _col(location)
    low = F.lower(loc)
    expr = None
    for label, pattern in MODALITY_RULES:
        expr = (F if expr is None else expr).when(low.rlike(pattern), F.lit(label))
    return F.when(loc.isNotNull(), expr.otherwise(F.lit(MODALITY_DEFAULT)))


def _word_pattern(words: Sequence[str]) -> str:
    return "(?<!" + _WORD_CHAR + ")(" + "|".join(words) + ")(?!" + _WORD_CHAR + ")"


def classify_seniority(level: str | Column, title: str | Column) -> Column:
    """'Junior', 'Pleno' or 'Senior' from the stated level, else from the clean title."""
    expr = None
    for text in (F.lower(_col(level)), F.lower(_col(title))):
        for label, words in SENIORITY_RULES:
            cond = text.rlike(_word_pattern(words))
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


# Four-digit year, optionally month and day of one or two digits, then optionally a
# time part introduced by "T" or a space; surrounding whitespace allowed.
_DATE_SHAPE = r"^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?\s*$"


def parse_collecting_date(text: str | Column) -> Column:
    """ISO-like date text to a date; anything else, including impossible dates, is null."""
    t = _col(text)
    return F.when(t.rlike(_DATE_SHAPE), t.try_cast("date"))


def surrogate_key(name: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 name; null stays null."""
    return F.sha2(_col(name), 256)


def job_fingerprint(
    title: str | Column, company: str | Column, city: str | Column, job_url: str | Column
) -> Column:
    """Content key of a posting: SHA-256 of the non-null fields joined by '||'."""
    return F.sha2(F.concat_ws("||", _col(title), _col(company), _col(city), _col(job_url)), 256)


_HEX, _TEXT = bytearray(b"h"), bytearray(b"t")  # what the bytes of a short key stand for


def short_id(text: str | Column) -> Column:
    """A key as bytes, one for two digits if it is lower-case hex; equal only for equal keys."""
    t = _col(text)
    return F.when(F.lower(F.hex(F.unhex(t))) == t, F.concat(F.lit(_HEX), F.unhex(t))).otherwise(
        F.concat(F.lit(_TEXT), t.cast("binary")))


def long_id(short: str | Column) -> Column:
    """The key that `short_id` shortened."""
    s = _col(short)
    rest = F.substr(s, F.lit(2))
    return F.when(F.substr(s, F.lit(1), F.lit(1)) == F.lit(_HEX), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def format_salary(amount: str | Column) -> Column:
    """'R$ 1.234,50' style text, rounded half-even to cents; unknown for null."""
    us = F.format_number(_col(amount), 2)
    return F.coalesce(
        F.concat(F.lit(CURRENCY_PREFIX), F.translate(us, ",.", ".,")), F.lit(UNKNOWN_LABEL)
    )


def label_or(text: str | Column, label: str) -> Column:
    """The text, or a label when it is null or empty."""
    return F.coalesce(F.nullif(_col(text), F.lit("")), F.lit(label))


def join_tags(tags: str | Column) -> Column:
    """Tags joined by comma and space; an empty list gives ''."""
    return F.coalesce(F.array_join(_col(tags), ", "), F.lit(""))


def format_date(day: str | Column) -> Column:
    """Day/month/year label of a date."""
    return F.date_format(_col(day), DATE_LABEL_FORMAT)
