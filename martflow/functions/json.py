"""Strict JSON parsing on top of Spark's variant type.

``from_json`` is too permissive for audits: it cannot distinguish ``0`` from ``"0"`` in a string
field, and it treats a single-object array as that object. Variants preserve each value's type.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.exact_json import from_exact_json, written_within_limits

# Falsy JSON values as Spark serializes them: null, false, zero and empty values.
EMPTY_JSON_TEXTS = ("null", "false", "0", "0.0", "-0.0", '""', "[]", "{}")

# Capture the text up to the next unpaired surrogate escape, then match that escape.
SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
LONE_SURROGATE_PATTERN = (
    rf"\G((?:[^\\]++|{SURROGATE_PAIR}|(?!{SURROGATE})\\.)*+){SURROGATE}"
)
# A number with an exponent, or one that exceeds the maximum decimal precision.
INEXACT_NUMBER = r"[:,\[]\s*+-?(?:[0-9.]{39}|[0-9.]++[eE])"


def prevent_filter_pushdown(value: Column) -> Column:
    """Block filter pushdown, which would inline an expensive expression into every predicate."""
    return F.explode_outer(F.array(value))


def with_json_object(
    rows: DataFrame,
    name: str,
    json_column: str,
    schema: str,
    **exact: Callable[[Column], Column],
) -> DataFrame:
    """Parse ``json_column`` as ``schema`` into column ``name``; null unless it is one JSON object.

    Fields that don't match ``schema`` are nulled individually. For duplicate keys, the last value
    is used. Spark rejects objects that have duplicate keys or exceed its size limits, so rejected
    input that looks like an object is retried with the exact Python parser.

    ``exact`` maps extra column names to functions of the raw JSON. They receive the text only if
    Spark might alter a value in it, and null otherwise.
    """
    text = F.col(json_column)
    # Spark stops parsing after the first value and would accept `{"a":1} junk`. In
    # `[text,sentinel]`, the sentinel is the second element only if the text is exactly one value.
    sentinel = F.xxhash64(text)

    def parse_with_sentinel(source: Column) -> Column:
        parts = (
            F.lit("["),
            _replace_lone_surrogates(source),
            F.lit(","),
            sentinel.cast("string"),
            F.lit("]"),
        )
        return F.try_parse_json(F.concat(*parts))

    starts_with_brace = text.rlike(r"\A[ \t\r\n]*+\{")
    needs_fallback = F.isnull(name) & starts_with_brace & text.rlike(r"\}[ \t\r\n]*+\z")
    sanitized = from_exact_json(
        F.when(needs_fallback, text), "string", written_within_limits
    )
    is_single_value = F.try_variant_get(name, "$[1]", "bigint") == sentinel
    typed = F.when(is_single_value, F.try_variant_get(name, "$[0]", schema))
    text_if_lossy = F.when(
        needs_fallback
        | text.rlike(INEXACT_NUMBER)
        | (_replace_lone_surrogates(text) != text),
        text,
    )
    exact_columns = {
        column: compute(text_if_lossy) for column, compute in exact.items()
    }
    return (
        rows.withColumn(
            name,
            prevent_filter_pushdown(
                F.when(starts_with_brace, parse_with_sentinel(text))
            ),
        )
        .withColumns(
            {name: F.coalesce(name, parse_with_sentinel(sanitized)), **exact_columns}
        )
        .withColumn(name, prevent_filter_pushdown(typed))
    )


def _replace_lone_surrogates(text: Column) -> Column:
    """Replace lone surrogates with ``?``. Spark does this too late and fails if keys collide."""
    may_have_surrogate = text.contains("\\ud") | text.contains("\\uD")
    return F.when(
        may_have_surrogate, F.regexp_replace(text, LONE_SURROGATE_PATTERN, "$1?")
    ).otherwise(text)


def member(value: Column, name: str) -> Column:
    """Return a variant's field, or null if it is missing or the variant is not an object."""
    return F.try_variant_get(value, f"$.{name}", "variant")


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return a JSON integer literal that fits in 64 bits; null for ``1.0``, ``"1"`` and others."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def is_null_or_absent(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def is_truthy(value: Column) -> Column:
    """Check that a value is present and is not null, false, zero, ``""``, ``[]`` or ``{}``."""
    return value.isNotNull() & ~F.to_json(value).isin(*EMPTY_JSON_TEXTS)


def json_type(value: Column) -> Column:
    """Return the JSON type name: null, boolean, number, string, array or object."""
    type_names = {
        "VOID": "null",
        "BOOLEAN": "boolean",
        "BIGINT": "number",
        "DECIMAL": "number",
        "DOUBLE": "number",
        "STRING": "string",
        "ARRAY": "array",
        "OBJECT": "object",
    }
    lookup = F.map_from_arrays(
        F.lit(list(type_names)), F.lit(list(type_names.values()))
    )
    return lookup[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)]
