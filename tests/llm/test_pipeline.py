from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from assaylake.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS_BY_ID,
    assert_passes_other_columns_through,
    collect_by_id,
    make_documents,
    generate_text,
)

PASSAGE = generate_text(50, 60)

# The email address is synthetic.
SEEDED_TEXTS = {
    100: generate_text(100, 300),
    101: generate_text(100, 300) + " thing",
    102: f"{generate_text(102, 150)} [{PASSAGE}]",
    103: f"{generate_text(103, 150)} ({PASSAGE})",
    104: PASSAGE,
    105: f"{generate_text(105, 30)} an.12@the.example {generate_text(106, 30)}",
    106: "12 34 56",
}


@pytest.fixture(scope="module")
def stages(spark, odd):
    n = len(SEEDED_TEXTS)
    seeded_df = make_documents(
        spark,
        list(SEEDED_TEXTS.values()),
        doc_id=list(SEEDED_TEXTS),
        lang=["en"] * n,
        source=["one"] * n,
    )
    results = {"input": odd.unionByName(seeded_df, allowMissingColumns=True)}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = materialize(stage(spark, [*results.values()][-1], ""))
    return results


def test_all_stages_except_last_preserve_schema(stages):
    for docs_df in [*stages.values()][:-1]:
        assert docs_df.dtypes == stages["input"].dtypes
        assert_passes_other_columns_through(docs_df.where("doc_id < 100"))


def test_each_stage_drops_only_expected_documents(stages):
    ids = [
        {row.doc_id for row in docs_df.select("doc_id").collect()}
        for docs_df in stages.values()
    ]
    dropped = [before - after for before, after in zip(ids, ids[1:])]
    assert dropped == [{-5, 0, 1, 8, 106}, {None, 3, 5, 101}, {104}, set(), set()]


def test_removes_repeats_redacts_emails_and_preserves_clean_texts(stages):
    actual = collect_by_id(stages["pii"], "text", "n_chars")
    assert all(len(text) == n_chars for text, n_chars in actual.values())
    assert actual[103][0] == SEEDED_TEXTS[103].replace(PASSAGE, "")
    assert actual[105][0] == SEEDED_TEXTS[105].replace("an.12@the.example", "<EMAIL>")
    assert all(
        actual[doc_id][0] == (SEEDED_TEXTS | EDGE_CASE_TEXTS_BY_ID)[doc_id]
        for doc_id in (2, 4, 6, 100, 102, 2**62)
    )


def test_packed_token_ids_decode_to_cleaned_texts(stages, tokenizer_file):
    chunks_pdf = stages["best_fit_packing"].toPandas().sort_values("piece")
    ids = chunks_pdf.groupby("doc_id").ids.agg(
        lambda chunks: [int(token) for chunk in chunks for token in chunk][:-1]
    )
    assert dict(ids.map(Tokenizer.from_file(tokenizer_file).decode)) == collect_by_id(
        stages["pii"], "text"
    )


def test_empty_corpus_produces_no_sequences(spark, empty, tmp_path):
    empty.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
