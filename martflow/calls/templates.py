"""Log template mining for free-text error messages."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.calls.failures import UNCODED, canonical_error_code
from martflow.calls.responses import explode_errors
from martflow.functions.json import as_string, member
from martflow.functions.text import clean_text
from martflow.operators.skew import find_hot_keys, lookup_join
from martflow.sources.scratch import materialize

WILDCARD = "<*>"
STACK_FRAME = r"\n[ \t]+(?:in|at) [^\n]*"
# (pattern, placeholder) pairs for masking variable values, applied in order.
VALUE_MASKS = (
    (r"""(?<!\w)(?:"[^"\n]*+"|'[^'\n]*+')(?!\w)""", "<text>"),
    (r"(?<![\w.])-?[0-9]++(?:\.[0-9]++)?(?!\w|\.\w)", "<number>"),
    (r"(?U)\b\w++(?:\.\w++)++", "<name>"),
    (r"(?U)\b(?=[^\W0-9]*+[0-9])\w++", "<id>"),
)
# A position is variable if at least this many distinct words occur between the same neighbours.
MIN_VARIANTS = 4
# Skip wildcards in messages with fewer fixed words, where the varying word identifies the failure.
MIN_FIXED_WORDS = 4


def error_message(error: Column) -> Column:
    """Return the error itself if it is a string, otherwise its ``message`` string field."""
    return F.coalesce(as_string(error), as_string(member(error, "message")))


def normalize_message(message: Column) -> Column:
    """Strip stack frames, mask values and normalize whitespace across the whole message."""
    normalized = F.regexp_replace(message, STACK_FRAME, "")
    for pattern, mask in VALUE_MASKS:
        normalized = F.regexp_replace(normalized, pattern, mask)
    return clean_text(F.regexp_replace(normalized, r"\s+", " "))


def learn_templates(messages: DataFrame) -> DataFrame:
    """Map each normalized message (``shape``) to a ``template`` with wildcards where words vary.

    The input must be deduplicated and materialized. Values such as usernames look like ordinary
    words, so they are detected by counting the distinct words at each position in messages with the
    same length and neighbouring words. This aggregation avoids pairwise message comparisons.
    """
    words = F.col("words")
    messages = messages.withColumns(
        {"words": F.split("shape", " "), "shape_id": F.sha2("shape", 256)}
    )

    def add_context(word: Column, position: Column) -> Column:
        prev_word, next_word = (
            F.coalesce(F.get(words, position + offset), F.lit("")) for offset in (-1, 1)
        )
        context = F.xxhash64(F.size(words), position, prev_word, next_word)
        return F.struct(
            word.alias("word"), position.alias("position"), context.alias("context")
        )

    multiword_messages = messages.filter(F.size(words) > 1)
    tokens = multiword_messages.select(
        "shape_id", F.inline(F.transform(words, add_context))
    )
    variable_contexts = (
        tokens.groupBy("context")
        .agg(F.count_distinct("word").alias("n_words"))
        .filter(F.col("n_words") >= MIN_VARIANTS)
    )
    wildcard_positions = (
        lookup_join(
            tokens,
            variable_contexts,
            find_hot_keys(tokens, "context"),
            ["shape_id"],
            "left_semi",
        )
        .groupBy("shape_id")
        .agg(F.collect_list("position").alias("positions"))
    )
    template_words = F.transform(
        words,
        lambda word, i: F.when(F.array_contains("positions", i), WILDCARD).otherwise(
            word
        ),
    )
    joined = messages.join(wildcard_positions, "shape_id", "left")
    fixed_words = F.filter(
        template_words, lambda word: word.rlike(r"^[^<]*\p{L}[^<]*$")
    )
    template = F.when(
        F.size(fixed_words) >= MIN_FIXED_WORDS, F.array_join(template_words, " ")
    )
    return joined.select("shape", F.coalesce(template, "shape").alias("template"))


def summarize_error_templates(
    calls: DataFrame, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Summarize each template; ``is_new`` means first seen within ``lookback`` of the last call."""
    errors = explode_errors(
        calls, "org_id", "started_at", message=error_message, code=canonical_error_code
    )
    messages = materialize(
        errors.withColumn("shape", normalize_message(F.col("message")))
    )
    messages = messages.filter(F.col("shape").isNotNull())
    templates = learn_templates(materialize(messages.select("shape").distinct()))
    last_call_at = calls.agg(F.max("started_at")).scalar()
    shortest_message = F.min(F.struct(F.length("message"), "message"))["message"]
    return (
        lookup_join(messages, templates, find_hot_keys(messages, "shape"), ["call_id"])
        .groupBy(F.xxhash64("template").alias("template_id"), "template")
        .agg(
            F.count("*").alias("n_errors"),
            F.count_if(F.col("code") == UNCODED).alias("n_uncoded"),
            F.count_distinct("call_id").alias("n_calls"),
            F.count_distinct("org_id").alias("n_orgs"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            shortest_message.alias("example"),
        )
        .withColumn("is_new", F.col("first_seen") > last_call_at - lookback)
    )
