"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve their input columns. See the underlying operators' docstrings for how null,
empty, long and duplicate rows are handled.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from martflow.llm.host_quality import filter_documents
from martflow.llm.pii.replacement import replace_personal_data
from martflow.llm.queries import packed_document_chunks, get_surrogate_key
from martflow.llm.repeated_bytes import remove_repeated_passages
from martflow.llm.simhash import drop_near_duplicates
from martflow.session import build_session
from martflow.sources.scratch import materialize
from martflow.sources.tables import table_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from mostly low-quality hosts."""
    return filter_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id per SimHash cluster. Duplicate ids count once; null ids are dropped."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 400 bytes or 50 words; drop documents left empty."""
    return remove_repeated_passages(docs, min_bytes=400, min_words=50)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with keyed surrogates. No rows are dropped."""
    return replace_personal_data(docs, get_surrogate_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its ids, sequence, step and rank."""
    return packed_document_chunks(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output to shared storage."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces, as Parquet")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
