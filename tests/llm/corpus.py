"""Small test corpora. All languages, texts and corruptions are synthetic."""

from __future__ import annotations

from collections.abc import Sequence
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": ["th", "ing", "er", "wh", "an", "ed", "ou", "st", "ly", "he"],
    "de": ["sch", "ung", "ei", "ü", "ber", "keit", "ach", "ß", "ge", "zu"],
    "fr": ["eau", "é", "oi", "que", "ment", "è", "aux", "ç", "le", "ai"],
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "id",
        "rank",
        "draw",
        "size",
        "group",
        "host",
        "declared",
        "vote",
        "part",
        "shard",
        "runs",
        "node",
    ),
    *(
        "a",
        "b",
        "n",
        "ids",
        "length",
        "Score",
        "kept",
        "language",
        "spans",
        "n_bytes",
        "_salt",
        "_parts",
        "x.y",
    ),
]


def generate_text(seed: int, n_words: int, language: str = "en") -> str:
    rng = Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Create a documents DataFrame with three partitions. IDs start at 0 unless ``doc_id`` is given."""
    ids = pa.array(range(len(texts)), pa.int64())
    table = pa.table({"doc_id": ids, "text": pa.array(texts, pa.string()), **columns})
    return spark.createDataFrame(table).repartition(3)


_EDGE_CASE_ROWS = [
    (-5, None, "en", "one"),
    (0, "", None, None),
    (1, " \t\n\x0b\x0c\r ", "en", "one"),
    (2, "Word", "en", None),
    (3, "wORD", None, "two"),
    (4, generate_text(1, 120), "en", "one"),
    (4, generate_text(1, 120), "en", "one"),
    (5, generate_text(1, 120), "en", "two"),
    (6, None, None, None),
    (6, generate_text(2, 80, "de"), "de", "two"),
    (None, generate_text(3, 70), "en", "one"),
    (7, "a" * 3000 + "\0" * 300 + " " * 200 + "é" * 500, "en", "one"),
    (8, "日本語　テキスト 😀 x  y \n\nit's <|endoftext|> İ\x1c\x85 z", "", "two"),
    (2**62, generate_text(4, 45_000, "fr"), "fr", "one"),
]

# Texts of the edge-case rows, before and after deduplicating by non-null ID.
EDGE_CASE_TEXTS = [text or "" for _, text, _, _ in _EDGE_CASE_ROWS]
EDGE_CASE_TEXTS_BY_ID = {
    doc_id: text or "" for doc_id, text, _, _ in _EDGE_CASE_ROWS if doc_id is not None
}


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and long texts, duplicate rows and IDs, and conflicting column names."""
    ids, texts, languages, sources = zip(*_EDGE_CASE_ROWS)
    docs = make_documents(spark, texts, doc_id=ids, lang=languages, source=sources)
    return docs.select(
        "*",
        F.length("text").cast("long").alias("n_chars"),
        *(F.lit("own").alias(n) for n in CONFLICTING_COLUMNS),
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def assert_passes_other_columns_through(result: DataFrame, *replaced_cols: str) -> None:
    passthrough_cols = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in replaced_cols
    ]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert set(
        result.select(*(f"`{name}`" for name in passthrough_cols)).collect()
    ) == {("own",) * len(passthrough_cols)}
