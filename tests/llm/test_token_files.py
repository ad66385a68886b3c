from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException

from assaylake.llm import queries
from assaylake.llm.token_files import TokenFileLayout, read_tokens, write_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS_BY_ID, make_documents, generate_text


def stream(texts: dict[int, str], library_ids) -> list[tuple]:
    ids_by_doc = {doc_id: [*library_ids(texts[doc_id]), 2] for doc_id in sorted(texts)}
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]


def count_scanned_rows(df) -> int:
    plan = df._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    return plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory, tokenizer_file):
    """Write documents with even IDs to a single multi-stripe ORC file and return the dataset path."""
    output_path = tmp_path_factory.mktemp("striped") / "tokens"
    docs_df = make_documents(
        spark,
        [generate_text(seed, 30) for seed in range(6000)],
        doc_id=range(0, 12_000, 2),
    )
    write_tokens(
        docs_df,
        str(output_path),
        tokenizer_file,
        end_id=2,
        n_shards=1,
        layout=TokenFileLayout(stripe_bytes=1 << 16),
    )
    return output_path


def test_edge_case_rows_round_trip_in_doc_id_order(
    spark, odd, tmp_path, tokenizer_file, library_ids
):
    write_tokens(odd, str(tmp_path), tokenizer_file, end_id=2)
    assert sorted(read_tokens(spark, str(tmp_path)).collect()) == stream(
        EDGE_CASE_TEXTS_BY_ID, library_ids
    )
    files = sorted((tmp_path / "documents").glob("*.orc"))
    assert len(files) > 1
    assert [
        doc_id
        for file in files
        for doc_id in pyarrow.orc.read_table(file)["doc_id"].to_pylist()
    ] == sorted(EDGE_CASE_TEXTS_BY_ID)


def test_empty_corpus_round_trips_and_is_not_overwritten(
    spark, empty, tmp_path, tokenizer_file
):
    write_tokens(empty, str(tmp_path), tokenizer_file, end_id=2)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(empty, str(tmp_path), tokenizer_file, end_id=2)


def test_multi_stripe_file_is_split_across_partitions(spark, striped, configure):
    (file,) = (striped / "documents").glob("*.orc")
    configure("spark.sql.files.maxPartitionBytes", file.stat().st_size // 4)
    partition_ids = (
        read_tokens(spark, str(striped)).selectExpr("spark_partition_id()").toPandas()
    )
    assert (
        pyarrow.orc.ORCFile(file).nstripes >= 4
        and len(partition_ids) == 6000
        and partition_ids.nunique().item() >= 4
    )


def test_statistics_and_bloom_filters_skip_non_matching_rows(spark, striped, configure):
    configure("spark.sql.adaptive.enabled", "false")
    tokens_df = read_tokens(spark, str(striped))
    assert (
        0
        < count_scanned_rows(tokens_df.where("doc_id = 7000"))
        <= TokenFileLayout().rows_per_index_entry
    )
    assert count_scanned_rows(tokens_df.where("doc_id = 7001")) == 0


def test_stored_tokens_on_realistic_corpus(spark, tables, labelled, library_ids):
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in stream(dict(labelled.text), library_ids)
    ]
    assert sorted(queries.stored_tokens(spark, tables).collect()) == expected
