"""Fallback Python JSON parser for the rare inputs that Spark's parser rejects or alters.

Number literals are preserved verbatim, and strings, keys and numbers have no length limit.
"""

import json
import sys
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Limits set safely below those of Spark's parser, which counts UTF-16 code units.
MAX_DEPTH = 500
MAX_NUMBER = 900
MAX_NAME = 20_000
MAX_STRING = 2_000_000

# Pickle this module by value so that workers don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RawJson(str):
    """JSON text that is serialized verbatim."""


def from_exact_json(
    text: Column, result_type: str, convert: Callable[[Any], Any]
) -> Column:
    """Parse JSON and apply ``convert``; return null for invalid JSON. Pass null to skip a row."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def parse_and_convert(payload: bytes | None) -> Any:
        if payload is None:
            return None
        try:
            value = json.loads(
                payload.decode(),
                parse_int=RawJson,
                parse_float=RawJson,
                parse_constant=_refuse,
            )
        except (ValueError, RecursionError):
            return None
        return convert(value)

    @F.arrow_udf(spark_type)
    def exact_json(batch: pa.Array) -> pa.Array:
        return pa.array(
            list(map(parse_and_convert, batch.to_numpy(zero_copy_only=False))),
            arrow_type,
        )

    return exact_json(text.cast("binary"))


def written(value: Any, within_limits: bool = False) -> str:
    """Serialize a parsed value to JSON.

    With ``within_limits``, values that Spark cannot parse are replaced by placeholders with the
    same JSON type and truthiness.
    """
    parts, stack = [], [(value, 0)]
    while stack:
        value, depth = stack.pop()
        if within_limits:
            value = _stand_in(value, depth)
        if isinstance(value, dict):
            opening, closing = "{", "}"
            items = [(f"{json.dumps(name)}:", member) for name, member in value.items()]
        elif isinstance(value, list):
            opening = "["
            closing = "]"
            items = [("", element) for element in value]
        else:
            parts.append(value if isinstance(value, RawJson) else json.dumps(value))
            continue
        parts.append(opening)
        stack.append((RawJson(closing), -1))
        for index, (prefix, item) in reversed(list(enumerate(items))):
            stack += (item, depth + 1), (RawJson("," * (index > 0) + prefix), -1)
    return "".join(parts)


def written_within_limits(value: Any) -> str:
    return written(value, within_limits=True)


def result_texts(response: Any) -> list[tuple[str, list[str], list[str]]]:
    """Return the serialized error, events and event data for each of a response's ``results``."""

    def get_field(value: Any, name: str) -> Any:
        return value.get(name) if isinstance(value, dict) else None

    def get_array(value: Any, name: str) -> list:
        return field if isinstance(field := get_field(value, name), list) else []

    def serialize_result(result: Any) -> tuple[str, list[str], list[str]]:
        events = get_array(result, "events")
        data = [written(get_field(event, "data")) for event in events]
        return written(get_field(result, "error")), list(map(written, events)), data

    return list(map(serialize_result, get_array(response, "results")))


def _stand_in(value: Any, depth: int) -> Any:
    """Fit a value to Spark's parser limits. Punctuation, marked by negative depth, is unchanged."""
    if isinstance(value, RawJson):
        if depth < 0 or len(value) <= MAX_NUMBER:
            return value
        return RawJson(
            "1e300" if value.lower().partition("e")[0].strip("-0.") else "0.0"
        )
    if isinstance(value, str):
        return value[:MAX_STRING]
    if value and isinstance(value, (dict, list)) and depth >= MAX_DEPTH:
        return RawJson('{"":0}' if isinstance(value, dict) else "[0]")
    if isinstance(value, dict):
        # Spark reads a lone surrogate as a question mark, which can produce duplicate keys.
        return {
            k[:MAX_NAME].encode(errors="replace").decode(): v for k, v in value.items()
        }
    return value


def _refuse(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
