from __future__ import annotations

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from assaylake.llm import queries
from assaylake.llm.frames import collect_training_sample
from assaylake.llm.quality_classifier import (
    TrainingConfig,
    score_quality,
    train_classifier,
)
from assaylake.llm.quality_rules import STATISTICS, apply_quality_rules, fit_log_ratios
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_passes_other_columns_through,
    collect_by_id,
    make_documents,
    generate_text,
)

SHORT_TRAINING = TrainingConfig(steps=600)


def reference_statistics(text: str) -> tuple:
    words = text.encode().split()
    lines = [line for line in text.encode().split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        len(b"".join(words).decode()),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def generate_low_quality_text(seed: int) -> str:
    # Deliberately corrupted for the test.
    return generate_text(seed, 80).replace(" ", "$$$ " if seed % 2 else " | ")


def test_statistics_at_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(60)]
    texts = [" ".join(distinct_words[:n]) for n in (49, 50)] + [
        " ".join(distinct_words[:n] + ["x"] * 30) for n in (29, 30)
    ]
    texts += [
        "a b\n\n \na b\na b\r\n \n\na b",
        "a b",
        "c a b c",
        "é\xa0é <#> a b c a b c",
    ]
    actual = collect_by_id(
        apply_quality_rules(make_documents(spark, texts).coalesce(1), np.zeros(8)),
        *STATISTICS,
        "base_failed",
    )
    assert actual == dict(enumerate(map(reference_statistics, texts)))
    assert [actual[doc_id][-1] for doc_id in range(4)] == [True, False, True, False]


def test_log_ratio_rejects_low_quality_text_of_any_length_and_keeps_untrusted_prose(
    spark,
):
    texts = (
        [generate_text(seed, 300) for seed in range(120)]
        + [generate_low_quality_text(seed) for seed in range(60)]
        + [" ".join([generate_low_quality_text(0)] * 9)]
    )
    docs_df = make_documents(spark, texts)
    actual = collect_by_id(
        apply_quality_rules(docs_df, fit_log_ratios(docs_df, F.col("doc_id") < 60)),
        "kept",
        "log_ratio",
    )
    assert [actual[doc_id][0] for doc_id in range(180)] == [True] * 120 + [False] * 60
    assert actual[180][1] == pytest.approx(actual[120][1], abs=0.02)


def test_rules_handle_edge_case_rows(odd, empty):
    ratios_without_trusted_docs = fit_log_ratios(odd, F.lit(None).cast("boolean"))
    assert not ratios_without_trusted_docs.any()
    result_df = apply_quality_rules(odd, ratios_without_trusted_docs).cache()
    assert sorted(result_df.select(*STATISTICS, "base_failed").collect()) == sorted(
        map(reference_statistics, EDGE_CASE_TEXTS)
    )
    assert_passes_other_columns_through(result_df, "kept")
    assert (
        apply_quality_rules(empty, fit_log_ratios(empty, F.lit(True))).collect() == []
    )


def test_rules_on_realistic_corpus(spark, tables, labelled):
    result_pdf = labelled.join(
        queries.quality_verdicts(spark, tables).toPandas().set_index("doc_id")
    )
    assert list(
        result_pdf[[*STATISTICS, "base_failed"]].itertuples(index=False)
    ) == list(result_pdf.text.map(reference_statistics))
    eval_pdf = result_pdf[~result_pdf.base_failed & result_pdf.quality.notna()]
    assert (
        not result_pdf.kept[result_pdf.base_failed].any()
        and (eval_pdf.kept == eval_pdf.quality).mean() >= 0.99
    )


def test_training_sample_respects_limits_and_ignores_order_and_duplicates(spark):
    docs_df = make_documents(
        spark, [generate_text(seed, 20) for seed in range(100)] + ["x" * 5000]
    ).drop("doc_id")
    sample = collect_training_sample(docs_df, max_rows=101, max_bytes=2000, seed=0)
    assert 1800 < sum(map(len, sample["text"].to_pylist())) <= 2000
    assert (
        collect_training_sample(
            docs_df.union(docs_df).repartition(5), max_rows=101, max_bytes=2000, seed=0
        )
        == sample
    )
    assert (
        len(collect_training_sample(docs_df, max_rows=7, max_bytes=10**6, seed=0)) == 7
    )


def test_classifier_handles_edge_case_rows(odd, empty):
    result_df = score_quality(
        odd, train_classifier(odd, F.col("doc_id") % 3, SHORT_TRAINING)
    ).cache()
    rows = result_df.select("text", "score", "predicted").collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert {row[1:] for row in rows if not (row.text or "").strip()} == {(0.5, 0)}
    assert_passes_other_columns_through(result_df, "score")
    untrained_model = train_classifier(empty, F.lit(1), SHORT_TRAINING)
    assert set(score_quality(odd, untrained_model).select("score").collect()) == {
        (0.5,)
    }
    assert score_quality(empty, untrained_model).collect() == []


def test_classifier_predicts_held_out_labels_without_leakage(
    spark, tables, labelled, tmp_path
):
    held_out = labelled.index.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2
    ).to_numpy(bool)
    # Flip the held-out labels so that any leakage into training lowers accuracy.
    flipped_labels = (
        labelled.quality.where(~held_out, 1 - labelled.quality).dropna().astype("int32")
    )
    pq.write_table(
        pa.Table.from_pandas(flipped_labels.reset_index()), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{tables}/documents.parquet"), tmp_path / "documents.parquet"
    )
    result_pdf = labelled.join(
        queries.quality_scores(spark, str(tmp_path)).toPandas().set_index("doc_id")
    )
    assert (result_pdf.held_out == held_out).all() and (
        result_pdf.predicted == (result_pdf.score >= 0.7)
    ).all()
    eval_pdf = result_pdf[held_out & result_pdf.quality.notna()]
    assert (eval_pdf.predicted == eval_pdf.quality).mean() >= 0.97
