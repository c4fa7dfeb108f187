"""Column expressions for cleaning and shaping article text.

All of these are built-in Spark expressions, so they run inside the JVM and
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip() sees it: the Unicode White_Space
# property plus the four ASCII separator controls U+001C..U+001F.
WHITE_SPACE = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]"
_STRIP_PATTERN = rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$"

# Maximal runs of Unicode letters or digits: the token rule used everywhere.
LETTER_RUN = r"[\p{L}\p{N}]+"

# One-pass markup removal for search snippets: a tag is '<' up to the next
# '>' with no line feed in between; the three entities are deleted, not
# decoded, so '&amp;' survives.
MARKUP_ENTITIES = ("&quot;", "&gt;", "&lt;")
TAG_PATTERN = r"<[^>\n]*>"


def sql_string(value: str) -> str:
    """A Spark SQL string literal for ``value`` (backslash escapes, as parsed by default)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs included)."""
    return F.regexp_replace(col, _STRIP_PATTERN, "")


def split_list(col: Column) -> Column:
    """Comma list to array: entries stripped, blank ones dropped, order kept.

    A null list gives an empty array.
    """
    parts = F.split(F.coalesce(col, F.lit("")), ",")
    return F.filter(F.transform(parts, strip_ws), lambda x: x != "")


def strip_markup(col: Column, entities: tuple[str, ...] = MARKUP_ENTITIES) -> Column:
    """Delete tags and the given entities in a single left-to-right pass.

    Text produced by a deletion is not scanned again, because the regex
    engine resumes after each match.  Null stays null.
    """
    pattern = "|".join([TAG_PATTERN, *entities])
    return F.regexp_replace(col, pattern, "")


def choose_link(original: Column, portal: Column) -> Column:
    """The press link unless it is null or empty, else the portal link."""
    return F.when(original.isNotNull() & (original != ""), original).otherwise(portal)


def joined_text(title: Column, description: Column) -> Column:
    """Title, one space, description; nulls count as empty text."""
    return F.concat(F.coalesce(title, F.lit("")), F.lit(" "), F.coalesce(description, F.lit("")))


def content_text(title: Column, description: Column) -> Column:
    """Title, one space, description; null when either part is null."""
    return F.concat(title, F.lit(" "), description)


def letter_runs(col: Column) -> Column:
    """Array of maximal letter-or-digit runs, in order, case kept."""
    return F.regexp_extract_all(F.coalesce(col, F.lit("")), F.lit(LETTER_RUN), 0)


def remove_literal(col: Column, marker: str) -> Column:
    """Remove every occurrence of a literal string."""
    return F.replace(col, F.lit(marker), F.lit(""))


def preview(col: Column, n: int, ellipsis: str = "when_cut") -> Column:
    """The first n code points of a text, with '...' always, never or when cut."""
    head = F.substring(col, 1, n)
    if ellipsis == "always":
        return F.concat(head, F.lit("..."))
    if ellipsis == "never":
        return head
    if ellipsis == "when_cut":
        return F.when(F.length(col) > n, F.concat(head, F.lit("..."))).otherwise(head)
    raise ValueError(f"unknown ellipsis mode {ellipsis!r}")


def excerpt(title: Column, body: Column, head: int = 150, tail: int = 150,
            marker: str = " ... ") -> Column:
    """Model input: title, a space, then the body, long bodies cut to head and tail."""
    title = F.coalesce(title, F.lit(""))
    cut = F.concat(F.substring(body, 1, head), F.lit(marker), F.right(body, F.lit(tail)))
    return F.concat(title, F.lit(" "),
                    F.when(F.length(body) > head + tail, cut).otherwise(body))


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def address_host(url: Column) -> Column:
    """The host of a web address in lower case; empty where the address names none."""
    return F.lower(F.regexp_extract(url, "://([^/?#:]*)", 1))
