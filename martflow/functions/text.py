"""Cleaning and matching text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def clean_text(text: Column | str) -> Column:
    """Trim spaces (U+0020 only), returning null if the result is empty."""
    return null_if_empty(F.trim(text))


def clean_code(text: Column | str) -> Column:
    """Normalize a status, segment or category code by trimming and uppercasing it."""
    return F.upper(clean_text(text))


def or_unknown(code: Column | str) -> Column:
    """Replace null codes with ``UNKNOWN`` so that their rows still appear in reports."""
    return F.coalesce(code, F.lit(UNKNOWN))


def matches(text: Column, pattern: str) -> Column:
    """Check that the whole string matches. Unlike ``$``, the anchor rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def join_with_space(first: Column | str, second: Column | str) -> Column:
    """Concatenate two strings with a space, returning null if either is null."""
    return F.concat(first, F.lit(" "), second)


def comma_list(names: Column) -> Column:
    """Join an array's non-null elements with commas, returning null if there are none."""
    return F.when(F.size(F.array_compact(names)) > 0, F.array_join(names, ","))


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host. Tolerates input ``parse_url`` rejects, such as spaces."""
    authority = F.regexp_extract(url, "://([^/?#]*)", 1)
    host_and_port = F.substring_index(authority, "@", -1)
    return null_if_empty(F.lower(F.substring_index(host_and_port, ":", 1)))
