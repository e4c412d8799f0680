import numpy as np

import corpus_pipeline
from martflow.llm.vocabulary import TOKEN, VocabularyFile, load_tokenizer
from martflow.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    create_dirty_documents,
)


def test_each_stage_processes_previous_stage_output(spark):
    # The email address is synthetic.
    email = "kim@corp.example.com"
    passage = generate_text("passage", 90)
    texts = [
        generate_text("clean", 20_000),
        generate_text("copied", 2000),
        generate_text("copied", 2000) + " postscript",
        f"{generate_text(3, 200)} {passage}",
        f"{passage} {generate_text(4, 200)}",
        f"{generate_text(5, 80)} {email}",
        *EDGE_CASE_TEXTS,
        generate_text("last", 60),
    ]
    docs = create_dirty_documents(spark, texts)
    stage_outputs = {}
    last_id = len(texts) - 1
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    for name, stage in cleaning_stages:
        result_df = materialize(stage(spark, docs, "unused"))
        assert result_df.dtypes == docs.dtypes
        docs, stage_outputs[name] = result_df, {
            row.doc_id: row.text for row in result_df.collect()
        }

    assert stage_outputs["quality_rules"].keys() == {0, 1, 2, 3, 4, 5, last_id}
    assert stage_outputs["near_duplicates"].keys() == {0, 1, 3, 4, 5, last_id}
    deduped_texts = {3: f"{generate_text(3, 200)} ", 4: f" {generate_text(4, 200)}"}
    assert (
        stage_outputs["repeated_passages"]
        == stage_outputs["near_duplicates"] | deduped_texts
    )
    final_texts = collect_by_id(docs, "text")
    assert email not in final_texts[5] and final_texts == stage_outputs[
        "repeated_passages"
    ] | {5: final_texts[5]}

    encode = load_tokenizer(VocabularyFile.read("word_bpe_49k.json")).encode
    pieces = sorted(packing_stage(spark, docs, "unused").collect())
    packed = np.frombuffer(b"".join(piece.token_ids for piece in pieces), TOKEN)
    token_ids = [
        [*encode(final_texts[n], add_special_tokens=False).ids, 1]
        for n in sorted(final_texts)
    ]
    assert packed.tolist() == [token for tokens in token_ids for token in tokens]


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_removes_all_occurrences_of_word_passage_below_byte_threshold(spark):
    passage = " ".join(f"w{n}" for n in range(51))
    assert len(passage) < 400
    variants = [passage, passage, passage.replace("0 ", "0\r\n")]
    texts = [
        f"{generate_text(n, 60)} {variant}\n{generate_text(n + 10, 60)}"
        for n, variant in enumerate(variants)
    ]
    clean_text = generate_text("clean", 200)
    deduped_df = corpus_pipeline.repeated_passages(
        spark, documents(spark, [*texts, clean_text]), "unused"
    )
    expected = [
        *(f"{generate_text(n, 60)} \n{generate_text(n + 10, 60)}" for n in range(3)),
        clean_text,
    ]
    assert collect_by_id(deduped_df, "text") == dict(enumerate(expected))
