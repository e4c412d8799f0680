import io
import shutil

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException

from martflow.llm.seekable import CorruptFileError, TokenFileReader, TokenFileWriter
from martflow.llm.token_files import read_token_files, write_token_files
from martflow.llm.vocabulary import TOKEN, VocabularyFile, load_tokenizer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    create_dirty_documents,
)

SIZES = np.array([1, 99, 100, 250, 7] * 20)


class CountingFile(io.BytesIO):
    n_read = 0

    def read(self, size):
        self.n_read += size
        return super().read(size)


def serialize_tokens(id_bytes):
    token_ids = np.random.default_rng(0).integers(0, 1 << 8 * id_bytes, SIZES.sum())
    sink = io.BytesIO()
    writer = TokenFileWriter(sink, id_bytes, frame_tokens=100)
    writer.add(np.arange(4), SIZES[:4], token_ids[:450])
    writer.add(np.arange(4, len(SIZES)), SIZES[4:], token_ids[450:])
    writer.finish()
    return token_ids, sink.getvalue()


def read_all_tokens(content):
    reader = TokenFileReader(io.BytesIO(content), len(content))
    return np.concatenate(
        [reader.tokens(index) for index in range(len(reader.doc_ids))]
    )


@pytest.mark.parametrize("id_bytes", [2, 4])
def test_file_is_readable_by_token_reader_and_plain_zstandard(id_bytes):
    token_ids, content = serialize_tokens(id_bytes)
    assert read_all_tokens(content).tolist() == token_ids.tolist()
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, f"<u{id_bytes}").tolist() == token_ids.tolist()


def test_document_lookup_reads_only_required_frames():
    token_ids, content = serialize_tokens(2)
    source = CountingFile(content)
    reader = TokenFileReader(source, len(content))
    source.n_read = 0
    assert reader.tokens(4).tolist() == token_ids[450:457].tolist()
    assert source.n_read < 250


@pytest.mark.parametrize("position", [0, 50, -2000, -500, -1])
def test_detects_file_corruption(position):
    # Corrupt one byte in a frame, the index, the seek table or the footer.
    content = bytearray(serialize_tokens(2)[1])
    content[position] ^= 0x10
    with pytest.raises(CorruptFileError):
        read_all_tokens(bytes(content))


def test_corpus_round_trip_on_edge_cases(spark, tmp_path):
    vocab_file = VocabularyFile.read("byte_bpe_50k.json")
    corpus_dir = tmp_path / "my corpus"
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 3000),
        *(generate_text(seed, 40) for seed in range(30)),
    ]
    docs = create_dirty_documents(spark, texts)
    write_token_files(
        docs,
        str(corpus_dir),
        vocab_file,
        end_id=0,
        file_text_bytes=12_000,
        frame_tokens=64,
    )
    files = list(corpus_dir.glob("data/*.zst"))
    assert len(files) > 1
    shutil.copy(files[0], corpus_dir / "data" / "tokens-of-a-lost-attempt.zst")

    encode = load_tokenizer(vocab_file).encode
    expected = {}
    start = 0
    for doc_id, text in enumerate(texts):
        token_ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        expected[doc_id] = (start, len(token_ids), np.array(token_ids, TOKEN).tobytes())
        start += len(token_ids)
    columns = "start", "n_tokens", "token_ids"
    assert collect_by_id(read_token_files(spark, str(corpus_dir)), *columns) == expected
    requested_ids_df = spark.sql(
        "SELECT explode(array(30L, 8, 8, 999, NULL)) AS doc_id"
    )
    subset_df = read_token_files(spark, str(corpus_dir), requested_ids_df)
    assert collect_by_id(subset_df, *columns) == {8: expected[8], 30: expected[30]}


def test_empty_corpus_is_written_and_not_overwritten(spark, tmp_path):
    vocab_file = VocabularyFile.read("byte_bpe_50k.json")
    docs = documents(spark, [])
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(docs, str(tmp_path), vocab_file, end_id=0)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(docs, str(tmp_path), vocab_file, end_id=0)
