"""Read and write a tokenized corpus as seekable Zstandard files on the executors.

A corpus is a folder with token files under ``data`` and a Parquet ``manifest`` with one row per
file. Each task attempt writes to a unique file name, and only the attempt that Spark commits is
recorded in the manifest. Executor loss and speculative execution therefore require no renames and
cannot duplicate documents.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.llm.arrays import (
    Batches,
    binary_array,
    split_batches_by_bytes,
    sizes_to_offsets,
    slice_by_weight,
)
from martflow.llm.documents import (
    select_texts_by_id,
    partition_count,
    task_count,
    total_text_bytes,
)
from martflow.llm.seekable import TokenFileReader, TokenFileWriter
from martflow.llm.vocabulary import (
    BATCH_BYTES,
    TOKEN,
    VocabularyFile,
    WordwiseEncoder,
    load_tokenizer,
)
from martflow.sources.files import Folder

MANIFEST_SCHEMA = "file string, first_doc_id long, n_tokens long, doc_ids array<long>"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, token_ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: VocabularyFile,
    end_id: int,
    file_text_bytes: int = 48 << 20,
    frame_tokens: int = 1 << 15,
) -> None:
    """Tokenize each text, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    Files are range-partitioned by ``doc_id`` and average ``file_text_bytes`` of text, or more if
    the file count is capped. Null and empty texts are stored as just ``end_id``, and long texts
    span multiple frames. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    Other columns are ignored. Empty input produces a corpus with no token files. An existing
    corpus is never overwritten.
    """
    texts = select_texts_by_id(docs)
    data_folder = Folder(docs.sparkSession, f"{folder}/data")
    data_folder.create()
    write_partition = partial(
        _write_file, data_folder.uri(), tokenizer_file, end_id, frame_tokens
    )
    n_files = task_count(partition_count(total_text_bytes(texts), file_text_bytes))
    (
        texts.repartitionByRange(n_files, "doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write_partition, MANIFEST_SCHEMA)
        .write.parquet(f"{folder}/manifest")
    )


def read_token_files(
    spark: SparkSession, folder: str, requested_ids: DataFrame | None = None
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)`` for all documents, or only ``requested_ids``.

    ``start`` is the document's token offset in the full corpus. Only files and frames containing a
    requested document are read, and each frame is verified. Unknown ids are ignored.
    """
    if not Folder(spark, f"{folder}/manifest").has("_SUCCESS"):
        raise FileNotFoundError(f"{folder} holds no completely written corpus")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    # An unpartitioned window is safe: there is one small row per file, and at most ``MAX_TASKS``.
    token_offset = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - F.col(
        "n_tokens"
    )
    files = manifest.select("file", token_offset.alias("start"))
    if requested_ids is None:
        files = files.withColumn("doc_ids", F.lit(None).cast("array<long>"))
    else:
        stored = manifest.select("file", F.explode("doc_ids").alias("doc_id"))
        matched = stored.join(requested_ids.select("doc_id").distinct(), "doc_id")
        requests = matched.groupBy("file").agg(F.array_agg("doc_id").alias("doc_ids"))
        files = files.join(requests, "file")
    read_partition = partial(_read_files, Folder(spark, f"{folder}/data").uri())
    return files.repartition(len(manifest.inputFiles())).mapInArrow(
        read_partition, DOCUMENT_SCHEMA
    )


def _write_file(
    folder: str,
    tokenizer_file: VocabularyFile,
    end_id: int,
    frame_tokens: int,
    batches: Batches,
) -> Iterator[pa.RecordBatch]:
    batches = split_batches_by_bytes(batches, "text", BATCH_BYTES)
    if (first_batch := next(batches, None)) is None:
        return
    tokenizer = load_tokenizer(tokenizer_file)
    encoder = WordwiseEncoder.of(tokenizer)
    id_bytes = 2 if max(end_id, *tokenizer.get_vocab().values()) < 1 << 16 else 4
    first_doc_id = first_batch["doc_id"][0].as_py()
    file_name = f"tokens-{first_doc_id:020d}-{uuid4().hex}.zst"
    fs, path = _resolve_filesystem(folder)
    doc_ids, total_tokens = [], 0
    with fs.open_output_stream(f"{path}/{file_name}", compression=None) as sink:
        writer = TokenFileWriter(sink, id_bytes, frame_tokens)
        for batch in chain([first_batch], batches):
            token_ids, n_tokens = encoder.encode_with_end(batch["text"], end_id)
            doc_ids.append(batch["doc_id"].to_numpy().copy())
            writer.add(doc_ids[-1], n_tokens, token_ids)
            total_tokens += len(token_ids)
        writer.finish()
    entry = {"file": file_name, "first_doc_id": first_doc_id, "n_tokens": total_tokens}
    yield pa.RecordBatch.from_pylist([{**entry, "doc_ids": np.concatenate(doc_ids)}])


def _read_files(folder: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_filesystem(folder)
    for request in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{request['file']}") as source:
            reader = TokenFileReader(source, source.size())
            doc_ids = (
                reader.doc_ids
                if request["doc_ids"] is None
                else sorted(request["doc_ids"])
            )
            doc_indices = np.searchsorted(reader.doc_ids, doc_ids)
            n_tokens = np.diff(reader.token_offsets)[doc_indices]
            for chunk in slice_by_weight(n_tokens * TOKEN.itemsize, BATCH_BYTES):
                token_ids = np.concatenate(
                    [reader.tokens(i) for i in doc_indices[chunk]], dtype=TOKEN
                )
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[doc_indices[chunk]],
                        "start": reader.token_offsets[doc_indices[chunk]]
                        + request["start"],
                        "n_tokens": n_tokens[chunk],
                        "token_ids": binary_array(
                            token_ids,
                            sizes_to_offsets(n_tokens[chunk]) * TOKEN.itemsize,
                        ),
                    }
                )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow filesystem and path."""
    if urlsplit(uri).scheme == "file":
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
