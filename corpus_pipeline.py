"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the
last preserve the input columns. Edge cases are handled by the operators: null text is treated as empty,
rows without a ``doc_id`` are dropped when documents are first compared, and repeated ids are deduplicated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.frames import (
    ROW,
    deduplicate_by_id,
    unwrap,
    filter_by_ids,
    wrap_except_text,
)
from assaylake.llm.language import fit_text_model, identify_languages
from assaylake.llm.near_duplicates import near_duplicate_groups
from assaylake.llm.packing import chunk_documents, pack_chunks
from assaylake.llm.personal_data import redact_personal_data, train_tagger
from assaylake.llm.queries import SEQUENCE_TOKENS, TOKENIZER, read_table
from assaylake.llm.repeats import remove_repeats
from assaylake.llm.tokenization import get_vocabulary_path
from assaylake.workspace import (
    materialize,
    materialize_with_cleanup,
    materialize_and_release,
)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters, a language outside the corpus labels, or a low-confidence prediction.

    ``lang`` is both the training label for the text model and the declared language; ``source`` is used as the host.
    """
    model = fit_text_model(docs, F.col("lang"))
    predictions = identify_languages(
        _nest_metadata_columns(docs), model, F.col(ROW)["source"], F.col(ROW)["lang"]
    )
    return unwrap(predictions.where("kept"), "text")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (0.8 similarity threshold on five-word shingles), keeping the lowest id per group."""
    groups = near_duplicate_groups(docs, threshold=0.8, shingle_words=5)
    return filter_by_ids(
        deduplicate_by_id(docs),
        materialize(groups.where("not kept").select("doc_id")),
        "left_anti",
    )


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring, and drop documents that become empty."""
    deduplicated_docs = remove_repeats(
        _nest_metadata_columns(docs), length=100, whole_characters=True
    )
    retained_docs = deduplicated_docs.where(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    return _restore_with_updated_text(
        retained_docs.withColumn(
            "text", F.nvl2("text", F.col("kept_bytes").cast("string"), "text")
        )
    )


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace email addresses, IP addresses, card numbers and phone numbers with placeholders."""
    return _restore_with_updated_text(
        redact_personal_data(_nest_metadata_columns(docs), train_tagger(docs))
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized document chunks into 2048-token sequences, returning each chunk's token ids and position."""
    chunks = chunk_documents(
        docs, get_vocabulary_path(TOKENIZER), end_id=0, capacity=SEQUENCE_TOKENS
    )
    return pack_chunks(chunks, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_by_language),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("pii", redact_pii),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_release(
            docs, materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
        )
    return docs


def _nest_metadata_columns(docs: DataFrame) -> DataFrame:
    """Expose ``doc_id`` and ``text``, nesting other columns in a struct to avoid collisions with operator output."""
    return wrap_except_text(docs, doc_id=F.col("doc_id"))


def _restore_with_updated_text(nested_df: DataFrame) -> DataFrame:
    docs = unwrap(nested_df, "text")
    return (
        docs.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )
