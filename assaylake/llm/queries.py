"""Named jobs that run the corpus operators on a directory of Parquet tables with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm import (
    byte_pairs,
    embedding_duplicates,
    language,
    near_duplicates,
    packing,
    pages,
    personal_data,
    quality_classifier,
    quality_rules,
    repeats,
    token_files,
)
from assaylake.llm.personal_patterns import KINDS
from assaylake.llm.tokenization import get_vocabulary_path
from assaylake.operators.skew import lookup
from assaylake.workspace import new_temp_path

TOKENIZER = "byte_bpe_50k.json"
MERGE_RANKS = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 100+ bytes and return per-document counts and a digest of the remaining text."""
    return repeats.remove_repeats(_read_texts(spark, data_dir), length=100).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.array_size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and keep flag (Jaccard threshold 0.85, five-word shingles)."""
    return near_duplicates.near_duplicate_groups(
        _read_texts(spark, data_dir), threshold=0.85
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links, group and keep flag (cosine threshold 0.93, within its label)."""
    return embedding_duplicates.near_duplicate_embeddings(
        read_table(spark, data_dir, "embeddings"), threshold=0.93
    ).rows


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus counts and a digest of the pattern matches."""
    docs = _read_texts(spark, data_dir)
    tagger = personal_data.train_tagger(docs)

    def count_spans(kind: str) -> Column:
        return (
            F.array_size(F.filter("base_spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans_col: str) -> Column:
        return F.array_join(
            F.transform(
                spans_col, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    digest = F.sha2(format_spans("base_spans"), 256).alias("base_sha256")
    tagged = personal_data.find_personal_data(docs, tagger)
    return tagged.select(
        "doc_id", *map(count_spans, KINDS), digest, format_spans("spans").alias("spans")
    )


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language and keep flag of every document (``doc_id``) and raw web page (``page_id``).

    The documents' ``lang`` column is used only as a training label, never as a feature. Documents use
    ``source`` as their host; pages use their URL's host and the language declared in their HTML.
    """
    docs = read_table(spark, data_dir, "documents")
    web_pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        pages.visible_text(F.col("html")).alias("text"),
        pages.extract_host(F.col("url")).alias("host"),
        pages.declared_language(F.col("html")).alias("declared"),
    )
    corpus = docs.select("doc_id", "text", F.col("source").alias("host")).unionByName(
        web_pages, allowMissingColumns=True
    )
    model = language.fit_text_model(docs, F.col("lang"))
    predictions = language.identify_languages(
        corpus, model, F.col("host"), F.col("declared")
    )
    return predictions.select("doc_id", "page_id", "language", "confidence", "kept")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC token files, then read back each one's offset, token count and checksum."""
    path = new_temp_path(spark, "tokens")
    token_files.write_tokens(
        _read_texts(spark, data_dir), path, get_vocabulary_path(TOKENIZER), end_id=2
    )
    tokens = token_files.read_tokens(spark, path)
    return tokens.select(
        "doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2048-token sequences and return each chunk's position and token id checksum."""
    chunks = packing.chunk_documents(
        _read_texts(spark, data_dir),
        get_vocabulary_path(TOKENIZER),
        end_id=0,
        capacity=SEQUENCE_TOKENS,
    )
    return packing.pack_chunks(chunks.drop("ids"), SEQUENCE_TOKENS)


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = byte_pairs.load_codec(spark, get_vocabulary_path(MERGE_RANKS))
    return byte_pairs.round_trip_digests(_read_texts(spark, data_dir), codec).drop(
        "text"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and keep flag, using good-quality, non-toxic documents as the trusted set."""
    docs = _read_texts(spark, data_dir)
    labelled = lookup(docs, read_table(spark, data_dir, "labels"), ["doc_id"], "left")
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    results = quality_rules.apply_quality_rules(
        docs, quality_rules.fit_log_ratios(labelled, is_trusted)
    )
    return results.select(
        "doc_id", *quality_rules.STATISTICS, "base_failed", "kept", "log_ratio"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality. A quarter of them are ``held_out`` from training."""
    docs = _read_texts(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    labels = (
        read_table(spark, data_dir, "labels")
        .where(~held_out)
        .select("doc_id", "quality")
    )
    classifier = quality_classifier.train_classifier(
        lookup(docs, labels, ["doc_id"]), F.col("quality")
    )
    scored = quality_classifier.score_quality(docs, classifier)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
