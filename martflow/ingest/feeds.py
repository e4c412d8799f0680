"""Partner feed loading. Every line is tracked with a validation status (``verdict``)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.json import (
    as_integer,
    as_string,
    prevent_filter_pushdown,
    is_null_or_absent,
    json_type,
    with_json_object,
)
from martflow.functions.money import parse_amount
from martflow.functions.text import matches, null_if_empty
from martflow.functions.times import parse_launch_date
from martflow.sources.scratch import ScratchSpace
from martflow.sources.warehouse import Warehouse

ACCEPTED, HEADER = "accepted", "header"
QUARANTINE_SCHEMA = "line_id bigint, file_name string, line_text string, verdict string"

# Data contract with partners: the fields of an order line and their JSON types.
ORDER_MEMBERS = {
    "order_id": "number",
    "customer_id": "number",
    "status": "string",
    "total": "string",
    "order_date": "string",
}

PAYMENT_FIELDS = ("payment_id", "order_id", "amount", "paid_date", "memo")
# A field is either fully quoted with inner quotes doubled, or has no quotes. Possessive
# quantifiers avoid backtracking on long fields.
CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse JSON lines into typed columns, with the first failed rule, if any, as ``verdict``."""
    schema = ", ".join(f"{name} variant" for name in ORDER_MEMBERS)
    line = F.col("line")
    parsed_df = with_json_object(lines, "line", "line_text", schema).withColumns(
        {
            "order_id": as_integer(line["order_id"]),
            "customer_id": as_integer(line["customer_id"]),
            "status": as_string(line["status"]),
            "total": parse_amount(as_string(line["total"])),
            "order_date": parse_launch_date(as_string(line["order_date"])),
        }
    )
    has_invalid_customer_id = F.col("customer_id").isNull() & ~is_null_or_absent(
        line["customer_id"]
    )
    verdict = (
        F.when(line.isNull(), "malformed")
        .when(F.col("order_id").isNull() | has_invalid_customer_id, "bad_id")
        .when(F.col("total").isNull(), "bad_total")
        .when(F.col("order_date").isNull(), "bad_date")
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumn("verdict", verdict).drop("line")


def parse_payment_lines(lines: DataFrame) -> DataFrame:
    """Parse CSV lines into typed columns, with the first failed rule, if any, as ``verdict``.

    Spark's CSV reader silently repairs stray quotes, so lines are split with a strict regex.
    """
    text = F.col("line_text")
    is_well_formed = matches(text, ",".join([CSV_FIELD] * len(PAYMENT_FIELDS)))
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({CSV_FIELD}),"), 1
    )
    parsers = (_parse_id, _parse_id, parse_amount, parse_launch_date, null_if_empty)
    unquoted = prevent_filter_pushdown(
        F.when(is_well_formed, F.transform(fields, _unquote))
    )
    parsed_df = lines.withColumn("fields", unquoted).withColumns(
        {
            name: parse(F.col("fields")[index])
            for index, (name, parse) in enumerate(zip(PAYMENT_FIELDS, parsers))
        }
    )
    verdict = (
        F.when(text == ",".join(PAYMENT_FIELDS), HEADER)
        .when(F.col("fields").isNull(), "malformed")
        .when(F.col("payment_id").isNull() | F.col("order_id").isNull(), "bad_id")
        .when(F.col("amount").isNull(), "bad_amount")
        .when(F.col("paid_date").isNull(), "bad_date")
        .otherwise(ACCEPTED)
    )
    return parsed_df.withColumn("verdict", verdict).drop("fields")


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).otherwise(field)


def _parse_id(text: Column) -> Column:
    return F.when(matches(text, "[0-9]{1,18}"), text.try_cast("bigint"))


@dataclass(frozen=True)
class Feed:
    """A partner feed definition: its line parser, output schema and optional unique key."""

    name: str
    parse: Callable[[DataFrame], DataFrame]
    schema: str
    unique_column: str | None = None

    def lines(self, landed_df: DataFrame) -> DataFrame:
        return landed_df.filter(F.col("feed_name") == self.name)


ORDER_FEED = Feed(
    "orders",
    parse_order_lines,
    "order_id bigint, customer_id bigint, status string, total decimal(12,2), order_date date",
)
PAYMENT_FEED = Feed(
    "payments",
    parse_payment_lines,
    "payment_id bigint, order_id bigint, amount decimal(12,2), paid_date date, memo string",
    unique_column="payment_id",
)


class FeedLoader:
    """Loads a feed into tables of accepted rows, quarantined lines and skipped header line ids."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self.feed = feed
        name = f"feed_{feed.name}"
        self.accepted = warehouse.table(name, f"line_id bigint, {feed.schema}")
        self.quarantine = warehouse.table(f"{name}_quarantine", QUARANTINE_SCHEMA)
        self.skipped = warehouse.table(
            f"{name}_skipped", "line_id bigint, verdict string"
        )

    def load(self, landed_df: DataFrame) -> int:
        """Load the lines that are not yet in any output table and return their count.

        Progress is derived from the tables themselves, so reruns are idempotent and interrupted
        runs can resume. If the input has only recent lines, only recent table data is scanned.
        """
        lines = self.feed.lines(landed_df)
        verdict = F.col("verdict")
        processed_df = self.verdicts().filter(
            F.col("line_id") >= lines.agg(F.min("line_id")).scalar()
        )
        with ScratchSpace(landed_df.sparkSession) as scratch:
            parsed_df = scratch.keep(
                self.feed.parse(lines.join(processed_df, "line_id", "left_anti"))
            )
            if self.feed.unique_column is not None:
                duplicates_df = scratch.keep(
                    self._repeats(parsed_df.filter(verdict == ACCEPTED))
                )
                parsed_df = parsed_df.join(duplicates_df, "line_id", "left").withColumn(
                    "verdict", F.coalesce("objection", verdict)
                )
            return (
                self.accepted.append(parsed_df.filter(verdict == ACCEPTED))
                + self.quarantine.append(
                    parsed_df.filter(~verdict.isin(ACCEPTED, HEADER))
                )
                + self.skipped.append(parsed_df.filter(verdict == HEADER))
            )

    def verdicts(self) -> DataFrame:
        """Return every processed line with its verdict, plus its parsed values if accepted."""
        excluded_df = (
            self.quarantine.read()
            .select("line_id", "verdict")
            .union(self.skipped.read())
        )
        accepted_df = self.accepted.read().withColumn("verdict", F.lit(ACCEPTED))
        return excluded_df.unionByName(accepted_df, allowMissingColumns=True)

    def _repeats(self, valid_df: DataFrame) -> DataFrame:
        """Flag all lines except the first of each new key as duplicates. Join keys are unique."""
        first_lines_df = valid_df.groupBy(self.feed.unique_column).agg(
            F.min("line_id").alias("line_id")
        )
        new_keys_df = first_lines_df.join(
            self.accepted.read(), self.feed.unique_column, "left_anti"
        )
        duplicates_df = valid_df.join(new_keys_df, "line_id", "left_anti")
        return duplicates_df.select("line_id", F.lit("duplicate").alias("objection"))


def profile_order_feed_schema(landed_df: DataFrame) -> DataFrame:
    """Return counts and first/last seen times per top-level field and JSON type in order lines."""
    expected_types = F.map_from_arrays(
        F.lit(list(ORDER_MEMBERS)), F.lit(list(ORDER_MEMBERS.values()))
    )
    return (
        with_json_object(
            ORDER_FEED.lines(landed_df), "line", "line_text", "map<string, variant>"
        )
        .select(
            "file_name", "ingested_at", F.explode("line").alias("member_name", "value")
        )
        .groupBy("member_name", json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count_distinct("file_name").alias("n_files"),
            F.min("ingested_at").alias("first_seen"),
            F.max("ingested_at").alias("last_seen"),
        )
        .withColumn(
            "is_declared",
            expected_types[F.col("member_name")].eqNullSafe(F.col("json_type")),
        )
    )
