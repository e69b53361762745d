"""Text functions that return Spark ``Column`` expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as whitespace when descriptions are collapsed:
# space, tab, newline, carriage return and form feed (no vertical tab).
WHITESPACE_CLASS = "[ \\t\\n\\r\\f]"

# ASCII word characters, the definition every title and skill rule uses.
WORD_CHAR = "[A-Za-z0-9_]"
NOT_AFTER_WORD = f"(?<!{WORD_CHAR})"
NOT_BEFORE_WORD = f"(?!{WORD_CHAR})"

# The entities a description is decoded from, in the order they are
# replaced; `&amp;` comes last so that each entity is decoded only once.
HTML_ENTITIES = [
    ("&lt;", "<"),
    ("&gt;", ">"),
    ("&quot;", '"'),
    ("&#39;", "'"),
    ("&nbsp;", " "),
    ("&amp;", "&"),
]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fold_case(col: Column | str) -> Column:
    """Lower-case with Unicode simple case mapping.

    Java's ``lower`` applies the two special-casing rules: dotted capital I
    becomes ``i`` plus a combining dot, and a word-final capital sigma
    becomes the final form. Simple mapping gives ``i`` and ``σ`` in both
    cases, so those letters are mapped first.
    """
    return F.lower(F.translate(_c(col), "\u0130\u03a3", "i\u03c3"))


def strip_unicode_spaces(col: Column | str) -> Column:
    """Remove Unicode space separators (category Zs) from both ends."""
    return F.regexp_replace(_c(col), "^\\p{Zs}+|\\p{Zs}+\\z", "")


def html_to_text(col: Column | str) -> Column:
    """Decode entities once, replace tags by a space and collapse whitespace.

    Steps, each over the whole string: decode the six entities above in
    order; replace every span from ``<`` to the nearest following ``>``
    (newlines included) by one space; collapse whitespace runs to one space;
    trim; an empty result becomes NULL. Script and style bodies stay.
    """
    text = _c(col)
    for entity, plain in HTML_ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(plain))
    text = F.regexp_replace(text, "<[^>]*>", " ")
    text = F.regexp_replace(text, WHITESPACE_CLASS + "+", " ")
    text = F.btrim(text, F.lit(" "))
    return F.nullif(text, F.lit(""))


def iso_timestamp(col: Column | str) -> Column:
    """Parse an ISO-8601 date-time; NULL unless it starts with a full date.

    A missing offset means UTC (the session zone). Bare years and words such
    as ``soon`` give NULL rather than an error.
    """
    text = _c(col)
    return F.when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}"),
                  text.try_cast("timestamp"))


def word_pattern(terms: list[str], kind: str = "word") -> str:
    """A Java regex for a list of regex terms with ASCII word edges.

    ``word`` needs a non-word character or the string edge on both sides,
    ``start`` only before the term, ``any`` is a plain search.
    """
    body = "(?:" + "|".join(terms) + ")"
    if kind == "word":
        return NOT_AFTER_WORD + body + NOT_BEFORE_WORD
    if kind == "start":
        return NOT_AFTER_WORD + body
    if kind == "any":
        return body
    raise ValueError(f"unknown match kind {kind!r}")
