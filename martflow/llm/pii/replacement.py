"""Assign a unique surrogate to each PII entity in a corpus and rewrite the texts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.documents import wrap_rows, let, stepwise, unwrap_rows
from martflow.llm.groups import skew_join
from martflow.llm.pii import detection, surrogates
from martflow.sources.scratch import ScratchSpace, materialize
from martflow.sources.tables import union_all

ENTITY = ["kind", "identity"]
MAX_ATTEMPTS = 64


def replace_personal_data(
    docs: DataFrame, key: str, count_as: str | None = None
) -> DataFrame:
    """Rewrite ``text`` with surrogates for names, contact details, account numbers and secrets.

    All mentions of an entity get the same surrogate, across documents and formats. Distinct
    entities get distinct surrogates, and except for given names, no surrogate matches a real value
    in the corpus. The result is deterministic for a given ``key`` and corpus. Anyone who has the
    key or can read the job's query plans can test guesses against the output. ``count_as`` names a
    column to add or overwrite with the number of replaced mentions.

    Texts without mentions, including null and empty ones, are unchanged and never shuffled. Long
    texts are not truncated. If mentions overlap, the leftmost takes precedence. Duplicate rows,
    null ids and all other columns, regardless of name, are preserved. Empty input returns no rows.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    rows = materialize(_with_mentions(docs))
    with stepwise(docs.sparkSession) as scratch:
        replacements = materialize(_build_replacements(rows, key, scratch))

    n_replaced = F.zeroifnull(
        F.array_size(F.array_compact("found.mentions.kind"))
    ).cast("long")
    extra_columns = {count_as: n_replaced} if count_as else {}
    pii_rows = rows.filter(n_replaced > 0).join(replacements, "row_id")
    segments = F.split(F.col("row.text"), F.col("found.pattern"))
    rewritten = unwrap_rows(
        pii_rows, surrogates.interleave(segments, F.col("new")), **extra_columns
    )
    return unwrap_rows(rows.filter(n_replaced == 0), **extra_columns).union(rewritten)


def assign_surrogates(
    entities: DataFrame, key: str, scratch: ScratchSpace
) -> DataFrame:
    """Add ``surrogate`` to distinct ``(kind, identity)`` rows, one-to-one within each kind.

    A candidate is rejected if it matches a real value or is already assigned. When candidates
    collide, the smallest identity gets the surrogate and the others retry.
    """
    kind, identity = F.col("kind"), F.col("identity")
    entities, n_pending = scratch.keep_observed(
        entities, F.count_if(kind != "given_name")
    )
    given_names = entities.filter(kind == "given_name")
    assigned = [
        given_names.withColumn(
            "surrogate", surrogates.given_name_surrogate(identity, key)
        )
    ]
    candidate = surrogates.generate_surrogate(
        kind, identity, F.col("attempt"), key
    ).alias("surrogate")
    pending = entities.filter(kind != "given_name")
    for attempt in range(MAX_ATTEMPTS):
        if not n_pending:
            return union_all(assigned)
        reserved = union_all(
            [entities.withColumn("surrogate", identity), *assigned]
        ).drop("identity")
        candidates = pending.withColumn("attempt", F.lit(attempt)).select(
            *ENTITY, candidate
        )
        accepted, n_accepted = scratch.keep_counted(
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("kind", "surrogate")
            .agg(
                F.min(identity).alias("identity"),
                F.every(identity.isNotNull()).alias("is_free"),
            )
            .filter("is_free")
            .drop("is_free")
        )
        assigned.append(accepted)
        if n_pending := n_pending - n_accepted:
            pending = scratch.keep(pending.join(accepted, ENTITY, "left_anti"))
    raise RuntimeError(f"{n_pending} entities found no unused surrogate")


def _with_mentions(docs: DataFrame) -> DataFrame:
    """Wrap each row, adding a unique ``row_id`` and a ``found`` struct (null if no PII matches)."""
    text = F.col("text").cast("string")

    def extract_mentions(secrets: Column, pattern: Column) -> Column:
        def with_kind(mention: Column) -> Column:
            return F.struct(
                mention.alias("mention"),
                detection.classify_mention(mention, secrets).alias("kind"),
            )

        mentions = F.transform(F.regexp_extract_all(text, pattern, 0), with_kind)
        return F.struct(pattern.alias("pattern"), mentions.alias("mentions"))

    matches = let(
        detection.extract_labelled_secrets(text),
        lambda secrets: let(
            detection.mention_pattern(text, secrets),
            lambda p: extract_mentions(secrets, p),
        ),
    )
    matches_or_null = F.when(detection.has_personal_data(text), matches)
    return wrap_rows(
        docs, row_id=F.monotonically_increasing_id(), found=matches_or_null
    )


def _build_replacements(rows: DataFrame, key: str, scratch: ScratchSpace) -> DataFrame:
    """Return ``(row_id, new)`` rows, where ``new`` lists a text's replacements in mention order."""
    mention, kind = F.col("mention"), F.col("kind")
    mentions = scratch.keep(
        rows.select("row_id", F.posexplode("found.mentions").alias("place", "one"))
        .select("row_id", "place", "one.*")
        .withColumn("identity", detection.normalize_mention(mention, kind))
    )
    entities = mentions.filter(kind.isNotNull()).select(*ENTITY).distinct()
    assigned = assign_surrogates(entities, key, scratch)
    rendered = surrogates.rendered(mention, kind, F.col("surrogate"))
    replacement = F.when(kind.isNull(), mention).otherwise(rendered).alias("new")
    return (
        skew_join(mentions, assigned, ENTITY, ["row_id", "place"], "left")
        .select("row_id", F.struct("place", replacement).alias("placed"))
        .groupBy("row_id")
        .agg(F.sort_array(F.array_agg("placed"))["new"].alias("new"))
    )
