"""A retried task may receive its rows in a different order and must still produce the same shuffle output."""

from __future__ import annotations

import numpy as np

from assaylake.llm import repeats
from tests.llm.corpus import generate_text


def test_parse_by_shard_is_independent_of_row_order(spark, configure, monkeypatch):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    monkeypatch.setattr(repeats, "_RUNS_PER_PORTION", 60)
    rows = [(doc_id, generate_text(doc_id % 2, 80)) for doc_id in range(12)]

    def collect_shuffle_output(input_rows: list[tuple[int, str]]) -> list:
        texts_df = spark.createDataFrame(
            input_rows, "doc_id long, text string"
        ).coalesce(1)
        return repeats._parse_by_shard(
            texts_df, 100, np.zeros(0, np.uint64), n_shards=8
        ).collect()

    assert collect_shuffle_output(rows) == collect_shuffle_output(
        rows[1::2] + rows[::2]
    )
