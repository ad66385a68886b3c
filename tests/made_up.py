"""Builders for small test studies and deliveries. All subjects, values and corruptions are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from assaylake import schema
from assaylake.model import Delivery
from assaylake.schema import LAYERS, Table

_DELIVERY_TABLES = (
    schema.INPUT_FILES,
    schema.SUBJECT_LINES,
    schema.MATRIX_LINES,
    schema.ANNOTATION_LINES,
)
_STUDY_TABLES = (
    schema.SUBJECTS,
    schema.VISITS,
    schema.SAMPLES,
    schema.MEASUREMENTS,
    schema.ANNOTATIONS,
)
_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# (file ID, source, lines, export time in days since 2024-01-01 or None if unknown)
File = tuple[int, str, Sequence[str], float | None]


def make_timestamp(day_offset: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(days=day_offset)


def make_arrow_table(table: Table, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in table.columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], arrow_schema
    )


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[tuple]
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_df(spark: SparkSession, **columns: Sequence) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_sample_rows(sample_ids: Iterable[str]) -> list[tuple]:
    return [(sample_id, *sample_id.split("-")) for sample_id in sample_ids]


def make_delivery_rows(files: Iterable[File]) -> dict[str, list[tuple]]:
    """Build the rows of the four delivery tables. A file's delay from export to receipt grows with its line count."""
    rows: dict[str, list[tuple]] = {table.name: [] for table in _DELIVERY_TABLES}
    for file_id, source, lines, export_day in files:
        rows["input_files"].append((file_id, source, f"inbox/{source} {file_id}"))
        timestamps = (
            None if export_day is None else make_timestamp(export_day),
            make_timestamp((export_day or 0) + len(lines) / 8),
        )
        table_name = {
            "subjects": "subject_lines",
            "annotations": "annotation_lines",
        }.get(source, "matrix_lines")
        layer = [source] if source in LAYERS else []
        rows[table_name] += [
            (file_id, line_number, *layer, line, *timestamps)
            for line_number, line in enumerate(lines, 1)
        ]
    return rows


def make_delivery(spark: SparkSession, files: Iterable[File]) -> Delivery:
    rows = make_delivery_rows(files)
    return Delivery(
        *(make_table_df(spark, table, rows[table.name]) for table in _DELIVERY_TABLES)
    )


def write_tables(output_dir: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables as Parquet with rows in shuffled order. Omitted tables are written empty."""
    for table in (
        *_DELIVERY_TABLES,
        *_STUDY_TABLES,
        schema.VISIT_DATES,
        schema.TARGETED_MEASUREMENTS,
    ):
        shuffled = list(rows.get(table.name, []))
        random.Random(0).shuffle(shuffled)
        pq.write_table(
            make_arrow_table(table, shuffled), output_dir / f"{table.name}.parquet"
        )
    return str(output_dir)


def write_degenerate_tables(output_dir: Path) -> str:
    """Write a study with no signal: a constant layer, a layer with no shared entities and an all-null layer."""
    sample_ids = [f"S{i}-{visit}" for i in range(12) for visit in range(3)]
    measurements = [
        ("metabolome", sample, f"M{value}", value)
        for sample in sample_ids
        for value in (0.0, 0.1, 7.3)
    ]
    measurements += [
        ("transcriptome", sample, f"only in {sample}", 5.0) for sample in sample_ids
    ]
    measurements += [("proteome", sample, "P", None) for sample in sample_ids]
    matrix = ["id\tP", *(f"{sample}\t7.3" for sample in sample_ids)]
    return write_tables(
        output_dir,
        subjects=[
            (f"S{i}", "C", "F", 50.1, 25.3, 100.7, ["IR", "IS"][i % 2])
            for i in range(12)
        ],
        samples=make_sample_rows(sample_ids),
        measurements=measurements + measurements[::2] * 2,
        **make_delivery_rows([(1, "proteome", matrix, 1), (2, "proteome", matrix, 1)]),
    )


_NO_BREAK = "\N{NO-BREAK SPACE}"
_WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
_NEXT_LINE = "\x85"
_TRANSCRIPTOME_LINES = [
    "\tTAVOX1\ttavox1\tTAVOX1\t\tG.1 \tG1\t\t",
    "PU7K2LD-01\t1.5\t2\t1_000\t-0.0\t 7 \t1e400",
    "PU7K2LD-1\tNA\t\t-nan\t1d\t0x1p3\t.5\t\t\r",
    "  PU7K2LD-02b\t5.\t+INF\t1__0\t\N{FULLWIDTH DIGIT ONE}\t1,5\t1e9",
    "PU7K2LD-01\t9\t2",
    "S1-\t3\t-4\t\t\t\t0",
    "-07\t1\t2\t3\t4\t5\t6\t7",
    "NEW-01",
    "NEW-02 \t\t",
    "\t1\t2",
    "A-B-C\t1\t2\t3\t4\t5\t6\t7",
    "",
    "S2\N{EN DASH}01\t1",
]
EDGE_CASE_FILES: list[File] = [
    (
        -5,
        "subjects",
        [
            "id,anything",
            "S1,C,F,71,24.9,160,IR",
            "S2,C,F,sixty,20,1,IS",
            "N1,unknown,F,70,18.5,NA,Unknown",
        ],
        9,
    ),
    (
        3,
        "subjects",
        [
            "S9,C,F,1,1,1,IR",
            "S2,Unknown,f,7_1,2.49e1,nan,unknown\r",
            f"{_NO_BREAK} S1,C,F,71,24.9,160,IR{_WIDE_SPACE}",
            "S1,,F ,inf,-1,NA,",
            ",A,M, 80 ,.5,5.,IR",
            "s1,A,M,80,21,,IR",
            'N2,"A,B",M,80,21,1,IR\r',
            "N3,A,M",
            "",
            "PU7K2LD,A,F,90,24.91,200,IR",
        ],
        2,
    ),
    (
        4,
        "subjects",
        ["header", "S1,,F ,inf,-1,NA,", "S1,C,F,71,24.9,160,IR", "S0,C,F,NA,20,100,IS"],
        None,
    ),
    (5, "subjects", [], None),
    (10, "transcriptome", _TRANSCRIPTOME_LINES, 3.6),
    (11, "transcriptome", _TRANSCRIPTOME_LINES, 1),
    (
        12,
        "transcriptome",
        [
            "id\tG1\tTAVOX1",
            "PU7K2LD-01\tNA\tjunk",
            "S3-01\tnan",
            "S4-01\t2\t4",
            "S5-01\t1\t8",
        ],
        30,
    ),
    (13, "transcriptome", ["id"], 3.6),
    (14, "proteome", _TRANSCRIPTOME_LINES, None),
    (15, "proteome", [], None),
    (
        16,
        "metabolome",
        ["id\tnegH_100_1", "PU7K2LD-01\tnan", "S1-01\t1e-320", *["QCPOOL-00\t3"] * 5],
        3.9,
    ),
    (
        17,
        "transcriptome",
        [_TRANSCRIPTOME_LINES[0], *reversed(_TRANSCRIPTOME_LINES[1:])],
        3.6,
    ),
    (18, "transcriptome", ["id"], 4),
    (
        20,
        "annotations",
        [
            "peak,names,kegg,hmdb,class,pathway",
            "negH_118.0412_3.1,x(1)(2)|PC(16:0)|y (3)|,C1|C2,H1||H3|H4||H6,Acid,Path|Way",
            f"negH_142.0937_6.8,z(12){_NEXT_LINE}|w(),|,,,\r",
            "negH_100.001_1.25,a|b|c|d|e|f|g|h|i|j,H1,C1,Sugar,Long",
            "negH_99.999_0.75,a,,,,",
            "negH_99.998999_1,a,,,,",
            "negH_100.0_1.250001,a,,,,",
            "posH_100_1,a,,,,",
            "negH_100_1,a,C9,,,",
            "negH_0_1,a,,,,",
            ",nameless,C1,,,",
            'p,"1,7-x",C1,H1,Acid,Path',
            " ",
        ],
        5,
    ),
    (
        21,
        "annotations",
        ["h", "negH_100_1,old,C8,,,", "negH_100_1,old,C8,,,", "M1,new,C2,,,"],
        None,
    ),
    (22, "annotations", ["h", "M1,tie,,H3,,", "M1,tie,,H3,,"], None),
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write a study with some signal and every kind of edge-case row, plus a delivery of edge-case files."""
    rng = np.random.default_rng(7)
    subjects = [
        ("PU7K2LD", None, "M", 70.0, 18.5, 200.0, "IR"),
        ("", "", "F", 0.0, -1.0, None, None),
        ("ODD1", "C", "F ", nan, inf, nan, "ir"),
        ("ODD2", "C", "F", 150.0, 1e20, inf, "Unknown"),
        ("ODD3", "\N{GREEK SMALL LETTER ALPHA}", "f", 75.0, nan, -inf, ""),
        ("None", "C", "X", 71.0, 24.9, 99.0, "IR"),
        ("tab\tbed", "C", "F", 72.0, 24.9, None, "IS"),
        ("S0", "C", "F", None, 20.0, 100.0, "IS"),
    ]
    for i in range(1, 26):
        sspg = float(rng.integers(60, 240))
        age = float(rng.integers(8, 16) * 5)
        bmi = round(rng.uniform(17, 33), 1)
        status = "IR" if sspg >= 150 else "IS"
        subjects.append((f"S{i}", "ABC"[i % 3], "FM"[i % 2], age, bmi, sspg, status))
    sample_ids = [
        f"PU7K2LD-{visit}"
        for visit in [*(f"{n:02d}" for n in range(1, 20)), "1", "02b", "", "9" * 19]
    ]
    sample_ids += [
        f"S{n}-{visit:02d}" for n in range(26) for visit in range(1, 2 + n % 3)
    ]
    sample_ids += ["QCPOOL-00", "GHOST-01", "-01", "ODD1-01", "ODD2-01"]
    sspg_by_subject = {row[0]: row[5] for row in subjects if row[0].startswith("S")}
    entities = {
        "transcriptome": [
            "TAVOX1",
            "tavox1",
            "G1",
            "G.1 ",
            "",
            "\N{GRINNING FACE}",
            "\N{FULLWIDTH DIGIT ONE}",
        ],
        "proteome": ["TAVOX1", "G1", "P2", "P3"],
        "metabolome": ["negH_118.0412_3.1", "negH_100_1", "M1", "M2", "M3", "M4"],
    }
    measurements = []
    for sample_id in [*sample_ids, "UNREGISTERED-01", *["QCPOOL-00"] * 25]:
        latent_factor = (
            rng.normal() + sspg_by_subject.get(sample_id.split("-")[0], 150) / 50
        )
        for layer, entity_ids in entities.items():
            measurements.append((layer, sample_id, "CONSTANT", 7.3))
            for index, entity_id in enumerate(entity_ids):
                value = round(
                    2 ** (6 + (index % 3 - 1) * latent_factor + rng.normal(0, 0.6)), 1
                )
                anomaly_index = rng.integers(70)
                if anomaly_index < 7:
                    value = [None, nan, inf, -inf, 0.0, -3.0, value * 500][
                        anomaly_index
                    ]
                measurements += [(layer, sample_id, entity_id, value)] * rng.choice(
                    [0, 1, 2], p=[0.1, 0.85, 0.05]
                )
    female_sample_ids = [f"S{i}-01" for i in range(2, 26, 2)]
    measurements += [
        ("proteome", sample_id, "WOMEN_ONLY", 1.0 + index**2)
        for index, sample_id in enumerate(female_sample_ids)
    ]
    measurements += [("proteome", sample_id, "ZERO", 0.0) for sample_id in sample_ids]
    measurements += [
        ("metabolome", "S1-77", "M1", None),
        ("metabolome", "S1-78", "ONLY_ZERO", 0.0),
    ]
    measurements += [
        ("metabolome", f"ODD2-{visit}", "RARE", 2.0) for visit in ("02", "03")
    ]
    samples = make_sample_rows(
        [*sample_ids, "S1-77", "S1-78", "S2-unmeasured", "ODD2-02", "ODD2-03"]
    )
    peaks = entities["metabolome"][:5]
    annotations = [
        (peak, "name", f"C{n % 3}", "", "Acid", "Path") for n, peak in enumerate(peaks)
    ] * 2
    annotations += [
        ("M1", "", "", "C0", "Acid|Amine", "path"),
        ("M1", "", "C5", "", "", ""),
        ("gone", *[""] * 5),
    ]
    annotations += [
        (peak, "", "", "H7", "Lipid", "Other ")
        for peak in ("CONSTANT", "M1", "M2", "M3", "")
    ]
    return write_tables(
        output_dir,
        subjects=subjects,
        samples=samples,
        visits=[
            (visit, subject)
            for _, subject, visit in samples[1:] + samples[1:4]
            if visit != "77"
        ],
        measurements=measurements,
        annotations=annotations,
        **make_delivery_rows(EDGE_CASE_FILES),
    )
