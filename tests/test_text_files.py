from __future__ import annotations

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from assaylake import settings
from assaylake.analysis.questions import export_answers
from assaylake.ingest.load import load_delivery
from assaylake.ingest.matrices import (
    parse_matrix_lines,
    parse_matrix_lines_without_labels,
    extract_measurements,
)
from assaylake.ingest.quarantine import extract_rejects, missing_file_rejects
from assaylake.plans import sql
from assaylake.plans.questions import QUESTION_PARAMETERS
from assaylake.schema import INPUT_FILES, MEASUREMENTS, REJECTS
from assaylake.sources.exports import write_tsv
from assaylake.sources.tables import Tables
from assaylake.sources.text_files import read_delivery
from tests.comparison import physical_plan, run_sql, collect_sorted_tuples
from tests.made_up import make_df


def read_output_lines(folder: Path) -> list[str]:
    return [
        line
        for file in sorted(folder.glob("part-*"))
        for line in file.read_text().split("\n")[:-1]
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    contents = {
        "a": ["" if n % 7 == 0 else f"a{n}" * (n % 40) for n in range(400)],
        "b": ["twice", "twice", "x" * 3000, "end"],
    }
    (tmp_path / "a").write_text("\n".join(contents["a"]) + "\n")
    (tmp_path / "b").write_bytes("\r\n".join(contents["b"]).encode())
    lines_df = read_delivery(
        spark, {"subjects": str(tmp_path)}, first_file_id=7
    ).subject_lines
    expected = [
        (file_id, *line)
        for file_id, content in enumerate(contents.values(), 7)
        for line in enumerate(content, 1)
    ]
    assert (
        collect_sorted_tuples(lines_df.select("file_id", "line_no", "line")) == expected
    )


def test_reads_files_folders_and_globs_and_reports_missing_files(spark, tmp_path):
    (tmp_path / "lab" / "deep").mkdir(parents=True)
    (tmp_path / "lab" / "deep" / "run 1+2 100%.tsv").write_text("id\tA\tB\nS-1\t1\t2\n")
    (tmp_path / "lab" / "run2.tsv.gz").write_bytes(
        gzip.compress(b"id\tB\tA\nS-2\t3\t4")
    )
    (tmp_path / "peaks_1.tsv").write_bytes("id\tcafé\nS-1\t5\n".encode())
    (tmp_path / "empty.csv").touch()
    paths = {
        "transcriptome": str(tmp_path / "lab"),
        "metabolome": [
            str(tmp_path / name)
            for name in ("peaks_*.tsv", "peaks_1.tsv", "late_*.tsv")
        ],
        "subjects": str(tmp_path / "empty.csv"),
    }
    expected_files = [
        f"file:{tmp_path}/lab/deep/run 1+2 100%.tsv",
        f"file:{tmp_path}/lab/run3.tsv",
    ]
    delivery = read_delivery(
        spark,
        paths,
        make_df(spark, source=["transcriptome"] * 2, file_path=expected_files),
    )
    assert collect_sorted_tuples(
        extract_measurements(parse_matrix_lines(delivery.matrix_lines))
    ) == [
        ("metabolome", "S-1", "café", 5.0),
        ("transcriptome", "S-1", "A", 1.0),
        ("transcriptome", "S-1", "B", 2.0),
        ("transcriptome", "S-2", "A", 4.0),
        ("transcriptome", "S-2", "B", 3.0),
    ]
    missing_files = [
        (source, Path(path).name)
        for source, path in collect_sorted_tuples(
            missing_file_rejects(delivery).select("source", "raw")
        )
    ]
    assert missing_files == [
        ("metabolome", "late_*.tsv"),
        ("subjects", "empty.csv"),
        ("transcriptome", "run3.tsv"),
    ]


def test_every_file_is_loaded_or_rejected_without_altering_ids(spark, store, tmp_path):
    (tmp_path / "lab").mkdir()
    # 0xE4 and 0xF6 are Latin-1 characters, deliberately included as invalid UTF-8.
    contents = {
        "run[1].tsv": b"id\tA\nS-1\t1\nS\xe4-1\t2\n",
        "run1.tsv": b"id\tnot asked for\nS-1\t1\n",
        "lab/_b.tsv": b"id\tB\nS-1\t3\n",
        "lab/_SUCCESS": b"",
        "lab/empty.tsv": b"",
        "lab/latin.tsv": b"id\tG\xe4\tG\xf6\nS-2\t4\t5\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    load_delivery(
        store,
        read_delivery(
            spark, {"proteome": [str(tmp_path / "run[1].tsv"), str(tmp_path / "lab")]}
        ),
    )
    assert collect_sorted_tuples(store.read(MEASUREMENTS)) == [
        ("proteome", "S-1", "A", 1.0)
    ]
    rejects_df = (
        store.read(REJECTS)
        .join(store.read(INPUT_FILES), "file_id")
        .select("file_path", "line_no", "reason")
    )
    assert [
        (Path(path).name, *rest) for path, *rest in collect_sorted_tuples(rejects_df)
    ] == [
        ("_b.tsv", 0, "missing_file"),
        ("empty.tsv", 0, "missing_file"),
        ("latin.tsv", 2, "bad_encoding"),
        ("run[1].tsv", 3, "bad_encoding"),
    ]


@pytest.mark.parametrize("broadcast_bytes, shuffled", [(0, True), (3000, False)])
def test_headers_above_broadcast_threshold_do_not_cause_partition_skew(
    spark, tmp_path, configure, broadcast_bytes, shuffled
):
    for name, value in {
        "adaptive.enabled": "false",
        "autoBroadcastJoinThreshold": -1,
    }.items():
        configure(f"spark.sql.{name}", value)
    configure(settings.BROADCAST_BYTES_KEY, broadcast_bytes)
    for file_index in range(10):
        (tmp_path / str(file_index)).write_text(
            f"id\t{'label' * 200}\n" + "S-1\t1\n" * (1 if file_index else 9000)
        )
    lines_df = read_delivery(spark, {"proteome": str(tmp_path)}).matrix_lines
    measurements_df = extract_measurements(parse_matrix_lines(lines_df))
    rows_per_partition = [
        row["count"]
        for row in measurements_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(rows_per_partition) == 9009 and (max(rows_per_partition) < 3500) == shuffled
    )
    assert (") Exchange" in physical_plan(measurements_df)) == shuffled
    assert ") Exchange" not in physical_plan(
        extract_rejects(parse_matrix_lines_without_labels(lines_df))
    )


def test_read_delivery_rejects_unknown_source(spark):
    with pytest.raises(ValueError, match="lipidome"):
        read_delivery(spark, {"lipidome": "anywhere"})


def test_loads_matrix_with_30k_columns(spark, tmp_path):
    columns = range(30_000)
    header = "\t".join(f"G{n}" for n in columns)
    data_line = "\t".join(map(str, columns))
    (tmp_path / "wide").write_text(f"id\t{header}\nS-1\t{data_line}")
    lines_df = read_delivery(spark, {"proteome": str(tmp_path / "wide")}).matrix_lines
    measurements_df = extract_measurements(parse_matrix_lines(lines_df)).select(
        "entity_id", "abundance"
    )
    assert dict(measurements_df.collect()) == {f"G{n}": n for n in columns}


def test_tsv_export_writes_null_as_none_and_preserves_empty_lines(spark, tmp_path):
    write_tsv(
        make_df(spark, text=['say "hi"'], number=[None], count=[3]),
        str(tmp_path / "row"),
    )
    write_tsv(make_df(spark, text=[""]), str(tmp_path / "empty"))
    assert read_output_lines(tmp_path / "row") == ['say "hi"\tNone\t3']
    assert read_output_lines(tmp_path / "empty") == [""]


def test_export_answers_preserves_sort_order_across_part_files(
    spark, data_dir, tmp_path, configure
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    folder = str(data_dir / "sf0.01")
    export_answers(Tables(spark, folder).study, str(tmp_path), QUESTION_PARAMETERS)
    for question_number, job_name in {
        2: "subjects_in_bmi_range",
        7: "frequent_pathways",
    }.items():
        expected = [
            "\t".join(map(str, row.values()))
            for row in run_sql(sql.load_statement(job_name), folder).to_pylist()
        ]
        assert len(list((tmp_path / f"question_{question_number}").glob("part-*"))) > 1
        assert read_output_lines(tmp_path / f"question_{question_number}") == expected
