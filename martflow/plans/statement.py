"""Parameterized SQL with ``{{name}}`` placeholders. Values are always bound, never interpolated."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Both patterns behave the same in Python and Spark. Placeholders must be unquoted.
PLACEHOLDER_PATTERN = r"\{\{ *([A-Za-z0-9_]+) *\}\}"
QUERY_START_PATTERN = (
    r"(?is)\A(?:\s|\(|--[^\n]*|/\*.*?\*/)*+(?:SELECT|WITH|VALUES|TABLE|FROM)\b"
)
# SQL comments and the three quoting styles. Parameters cannot be bound inside any of them.
COMMENT_PATTERN = r"--[^\n]*|/\*(?s:.*?)\*/"
QUOTED_PATTERN = r"""'(?:[^'\\]|\\.)*+'|"(?:[^"\\]|\\.)*+"|`[^`]*+`"""
INSERT_OVERWRITE_PATTERN = rf"(?i)(?:\s|{COMMENT_PATTERN})*+INSERT\s+OVERWRITE\s+(?:TABLE\s+)?(\w+(?:\.\w+)?)\s"

Params = Mapping[str, str | None]
Inputs = Mapping[str, DataFrame]


class UnboundParameterError(ValueError):
    """Raised when no value is supplied for a placeholder."""


class QuotedPlaceholderError(ValueError):
    """Raised when a placeholder appears inside quotes."""


@dataclass(frozen=True)
class Statement:
    text: str

    @property
    def placeholders(self) -> list[str]:
        """Sorted placeholder names, ignoring comments.

        Quoted placeholders are rejected because they would be treated as literal text.
        """
        matches = re.findall(
            f"{COMMENT_PATTERN}|({QUOTED_PATTERN})|{PLACEHOLDER_PATTERN}", self.text
        )
        if quoted_match := re.search(
            PLACEHOLDER_PATTERN, "\n".join(quoted for quoted, _ in matches)
        ):
            raise QuotedPlaceholderError(
                f"write {quoted_match[0]} without quotes around it"
            )
        return sorted({name for _, name in matches if name})

    def rendered(self, to_expression: Callable[[str], str]) -> str:
        """Return the SQL text with each placeholder replaced by ``to_expression(name)``."""
        return self._replaced(PLACEHOLDER_PATTERN, to_expression).rstrip("; \t\r\n")

    def in_schemas(self, databases: Mapping[str, str]) -> "Statement":
        """Return a copy with each ``schema.`` qualifier replaced by its mapped database."""

        def resolve_qualifier(name: str) -> str:
            return f"{databases.get(name.lower(), name)}."

        return Statement(self._replaced(r"(?<![\w.])(\w+)\.", resolve_qualifier))

    def as_overwrite(self) -> tuple[str | None, "Statement"]:
        """The table that an ``INSERT OVERWRITE`` names, if this is one, and the query to run."""
        match = re.match(INSERT_OVERWRITE_PATTERN, self.text)
        return (
            (match[1], Statement(self.text[match.end() :])) if match else (None, self)
        )

    def _replaced(self, pattern: str, replacement: Callable[[str], str]) -> str:
        def replace(match: re.Match) -> str:
            return match[0] if match[1] is None else replacement(match[1])

        return re.sub(
            f"{COMMENT_PATTERN}|{QUOTED_PATTERN}|{pattern}", replace, self.text
        )

    def bind(
        self,
        spark: SparkSession,
        params: Params | None = None,
        inputs: Inputs | None = None,
    ) -> DataFrame:
        """Bind the parameters and submit the statement to Spark. Unused parameters are ignored.

        Without ``inputs``, any statement is allowed and runs against the catalog. With ``inputs``,
        it must be a query and can reference them as tables.
        """
        values = {name: (params or {}).get(name) for name in self.placeholders}
        unbound = [name for name, value in values.items() if value is None]
        if unbound:
            raise UnboundParameterError(f"no value for {', '.join(unbound)}")
        markers = {name: f"p{position}" for position, name in enumerate(values)}
        text = self.rendered(lambda name: f":{markers[name]}")
        args = {markers[name]: value for name, value in values.items()}
        return (
            query_dataframes(spark, text, inputs, args)
            if inputs
            else spark.sql(text, args=args)
        )


def query_dataframes(
    spark: SparkSession, query: str, inputs: Inputs, args: dict[str, str] | None = None
) -> DataFrame:
    """Run a query on named DataFrames without leaking or replacing temp views in the session.

    The query is wrapped in a subquery, where Spark's grammar does not allow writes.
    """
    ctes = ", ".join(f"{name} AS (TABLE {{{name}}})" for name in inputs)
    body = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{body}\n)", args=args, **inputs)
