"""Helpers for building small test corpora with edge-case rows. All texts are synthetic."""

import random

import pyarrow as pa

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row starts cut words found row_id host pool fingerprint a.b".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "  Two\x0bWORDS\r\n",
    "It's  they'll   go , ok.\n\n 1234.5",
    "<|endoftext|> and <s> mid<|endoftext|>dle",
    "ΣΊΣΥΦΟΣ é İstanbul 日本語のテキスト 🙂🙂 \x00 ▁ x▁ y",
]


def generate_text(seed, n_words):
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mié",
        "tur",
        "en",
        "ßa",
        "on",
        "ri",
        "the",
        "ing",
        "ou",
        "ex",
    ]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice([""] * 9 + [",", ".", ".\nAnd"]) for word in words
    )


def documents(spark, texts, ids=None, sources=None, n_partitions=3):
    ids = range(len(texts)) if ids is None else ids
    n_chars = [None if text is None else len(text) for text in texts]
    columns = [list(ids), texts, sources or ["site"] * len(texts), n_chars]
    return spark.createDataFrame(pa.table(columns, schema=SCHEMA)).coalesce(
        n_partitions
    )


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'theirs' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def create_dirty_documents(spark, texts):
    """Build documents with IDs from 0, conflicting columns and three rows operators must ignore.

    Two of the extra rows duplicate the last ID, and the third has a null ID.
    """
    last_id = len(texts) - 1
    ids = [*range(len(texts)), last_id, last_id, None]
    return with_conflicting_columns(
        documents(spark, [*texts, texts[last_id], None, "no id"], ids)
    )


def collect_by_id(df, *columns, key="doc_id"):
    rows = df.select(key, *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows}
