"""Queries that run each operator on a full input table and summarize it as counts and digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.llm.bpe import encode_and_decode
from martflow.llm.documents import text_or_empty, extract_words
from martflow.llm.embedding_dedup import cluster_embeddings
from martflow.llm.host_quality import evaluate_documents
from martflow.llm.packing import pack_documents
from martflow.llm.pii.replacement import replace_personal_data
from martflow.llm.repeated_bytes import cut_repeated_bytes
from martflow.llm.repeated_windows import remove_repeated_windows
from martflow.llm.simhash import simhash_clusters
from martflow.llm.token_counts import count_tokens
from martflow.llm.token_files import read_token_files, write_token_files
from martflow.llm.vocabulary import TOKEN, VocabularyFile
from martflow.sources.scratch import create_scratch_dir
from martflow.sources.tables import table_path

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.martflow.surrogates.secret"
PUBLIC_TRIAL_KEY = "public key for trial runs"


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to seekable token files, read it back and summarize each document."""
    output_dir = create_scratch_dir(spark, "token-files")
    tokenizer_file = VocabularyFile.read("byte_bpe_50k.json")
    write_token_files(
        _read_documents(spark, data_dir), output_dir, tokenizer_file, end_id=0
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text with byte-level BPE, returning token counts and digests."""
    ranks_file = VocabularyFile.read("byte_bpe_multi_50k.tiktoken")
    return encode_and_decode(_read_documents(spark, data_dir), ranks_file).select(
        "doc_id",
        (F.octet_length("token_ids") / TOKEN.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed a 4,096-token context."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), VocabularyFile.read("piece_bpe_32k.model")
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of 256 to 2,048 tokens and return each chunk's position."""
    return packed_document_chunks(_read_documents(spark, data_dir)).drop("token_ids")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 20-word windows that occur earlier in the corpus."""
    deduped_df = remove_repeated_windows(
        _read_documents(spark, data_dir).select("doc_id", "text"), 20
    )
    return deduped_df.withColumn("words", extract_words(text_or_empty())).select(
        "doc_id",
        (F.size("words") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("words", " "), 256).alias("kept_sha256"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each text after removing 400-byte substrings that occur more than once.

    The last two columns describe passage deduplication, which also removes 50-word repeats that
    are shorter than 400 bytes.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    deduped_df = cut_repeated_bytes(docs, 400, min_words=50)
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduped_df.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (n_bytes - F.octet_length("passage_kept")).alias("n_passage_removed"),
        F.sha2("passage_kept", 256).alias("passage_kept_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    clusters_df = simhash_clusters(
        _read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    return cluster_embeddings(
        spark.read.parquet(table_path(data_dir, "embeddings")), 0.93
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, its host-level result and whether it is kept."""
    return evaluate_documents(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "host", "host_failure_rate", "host_rejected"),
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogate values."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, get_surrogate_key(spark), count_as="n_replaced")


def packed_document_chunks(docs: DataFrame) -> DataFrame:
    """Pack documents with the word-level vocabulary and return chunks with token id checksums."""
    return pack_documents(
        docs, VocabularyFile.read("word_bpe_49k.json"), end_id=1
    ).select(
        *(
            "doc_id",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
        ),
        *("sequence_id", "offset", "context", "step_id", "rank", "token_ids"),
    )


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's surrogate key, defaulting to the public trial key.

    With the public key, anyone can test guesses of the original values against the output.
    """
    return spark.conf.get(SURROGATE_KEY_SETTING, PUBLIC_TRIAL_KEY)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))
