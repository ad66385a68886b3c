"""Exact substring deduplication using a sharded suffix array built by prefix-free parsing.

Only the first ``length`` bytes of a suffix, its *window*, determine whether it is a duplicate, and they
always contain the trigger that closes the suffix's phrase. Identical windows therefore share that
trigger, so the corpus suffix array can be partitioned into independent shards by trigger:

1. Each task parses its documents. A *parse suffix* is a phrase extended to the end of its last window.
   It is shuffled as a 128-bit fingerprint (the ``trigger`` and ``name`` hashes), without its text.
2. Parse suffixes are sorted by fingerprint and position. The first occurrence of each is kept, and the
   windows of the rest are marked as duplicates. This step reduces the data volume for repetitive text.
3. Triggers with one remaining parse suffix need no further sorting. For the others, the text is fetched
   and the suffix arrays of its dictionary and parse are combined into the corpus suffix order
   (``prefix_free.argsort_suffixes``). Identical windows are then adjacent, and all but the first
   occurrence are duplicates.

A *hot trigger* has too many distinct parse suffixes for one task, as happens at boilerplate boundaries.
To avoid skew, its phrases are split into one per window, which step 2 then partitions by fingerprint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from assaylake import settings
from assaylake.llm.arrays import (
    to_list_array,
    enumerate_segments,
    mix64,
    is_duplicated,
    lengths_to_offsets,
    concat_ranges,
    is_group_start,
)
from assaylake.llm.frames import (
    ROW,
    map_batches,
    deduplicate_by_id,
    iter_text_blocks,
    unwrap,
    wrap_except_text,
)
from assaylake.llm.prefix_free import Parse, Triggers, argsort_suffixes, extract_windows
from assaylake.llm.texts import Texts
from assaylake.workspace import materialize

# A run is ``count`` consecutive windows beginning at ``start``. Confirmed duplicates need no ``trigger`` or ``name``.
_RUN_DTYPE = np.dtype(
    [
        ("trigger", "u8"),
        ("name", "u8"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("count", "i4"),
        ("repeats", "?"),
    ]
)
_RUN_SCHEMA = "doc_id long, start int, count int, repeats boolean, trigger long"
_EXCERPT_SCHEMA = "shard int, doc_id long, start int, excerpt binary"
_RESULT_SCHEMA = "n_bytes long, n_removed long, removed array<struct<start: long, end: long>>, kept_bytes binary"

# Once the task count reaches this cap, each task processes more shards sequentially; shard size is unchanged.
_MAX_TASKS = 1 << 17
_SHARDS_PER_TASK = 4
_TEXT_BYTES_PER_SHARD = 1 << 24
_RUNS_PER_PORTION = 1 << 20
_WINDOWS_PER_SHARD = 1 << 17
_MAX_SUFFIXES_PER_TRIGGER = 1 << 13
_MAX_HOT_TRIGGERS = 1 << 20
_SAMPLES_AT_THRESHOLD = 16


def remove_repeats(
    docs: DataFrame, length: int = 100, whole_characters: bool = False
) -> DataFrame:
    """Remove every byte of ``text`` covered by a ``length``-byte substring that also occurs earlier.

    Occurrences are ordered by ``doc_id``, then by start offset. Matches are evaluated on the original
    input and never span document boundaries. Adds ``n_bytes``, ``n_removed``, the maximal ``removed``
    byte spans (end-exclusive) and ``kept_bytes``. With ``whole_characters``, partially covered
    characters are preserved so that ``kept_bytes`` is valid UTF-8.

    Nothing is removed from null, empty or short text. Rows with a null id are dropped and the rest
    are deduplicated by id, so a document listed twice is not matched against itself.
    """
    texts = wrap_except_text(
        deduplicate_by_id(docs), doc_id=F.col("doc_id").cast("long")
    )
    runs = materialize(_find_candidate_runs(texts.drop(ROW), length))

    # Repartition once so that both joins below reuse the same shuffle.
    texts = texts.repartition("doc_id")
    verified_runs = _verify_candidate_runs(texts, runs.where("not repeats"), length)
    duplicate_runs = _collect_runs_by_document(
        runs.where("repeats").unionByName(verified_runs), "start", "count"
    )

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches):
            results = _remove_repeated_spans(
                block, batch["runs"], length, whole_characters
            )
            yield pa.record_batch({ROW: batch[ROW], "text": batch["text"], **results})

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([*texts.drop("doc_id").schema, *result_schema])
    return unwrap(
        map_batches(texts.join(duplicate_runs, "doc_id", "left"), remove_spans, schema),
        "text",
        *result_schema.names,
    )


def _find_candidate_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return confirmed duplicate runs, plus candidate runs where distinct parse suffixes share a trigger."""
    n_docs, n_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    n_shards = _compute_shard_count(
        texts.sparkSession, n_bytes or 0, _TEXT_BYTES_PER_SHARD
    )

    def find_shard_candidates(shard: pa.Table) -> pa.Table:
        runs = _mark_duplicate_runs(_deserialize_runs(shard["runs"]))
        return _runs_to_table(runs[runs["repeats"] | is_duplicated(runs["trigger"])])

    serialized_runs = _parse_by_shard(
        texts, length, _find_hot_triggers(texts, n_docs, length), n_shards
    )
    return _map_shards(serialized_runs, n_shards, find_shard_candidates)


def _parse_by_shard(
    texts: DataFrame, length: int, hot_triggers: np.ndarray, n_shards: int
) -> DataFrame:
    """Parse the documents into serialized ``runs``, keyed by destination ``shard``.

    A run's shard depends on whether it is marked as a duplicate within its buffer. Documents are parsed
    in id order so that a retried task produces the same buffers. Otherwise, runs could be lost when
    some shards read the output of the first attempt and others read the retry.
    """
    hot_triggers_bc = texts.sparkSession.sparkContext.broadcast(hot_triggers)

    def serialize(runs: np.ndarray) -> pa.RecordBatch:
        return _serialize_runs(
            runs,
            np.where(runs["repeats"], mix64(runs["doc_id"]), runs["trigger"])
            % n_shards,
        )

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(
            serialize,
            map(
                _mark_duplicate_runs,
                _buffer_runs(_parse_batches(batches, length, hot_triggers_bc.value)),
            ),
        )

    return map_batches(
        texts.sortWithinPartitions("doc_id"), parse_partition, "shard int, runs binary"
    )


def _compute_shard_count(spark: SparkSession, size: int, size_per_shard: int) -> int:
    """Return a shard count large enough to meet the target shard size and use every shuffle partition."""
    n_tasks = math.ceil(size / (size_per_shard * _SHARDS_PER_TASK))
    return _SHARDS_PER_TASK * max(n_tasks, settings.get_shuffle_partitions(spark))


def _map_shards(
    df: DataFrame, n_shards: int, find_runs: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``find_runs`` per shard, assigning shards to tasks round-robin since hash partitioning would cause skew."""
    partitioned = df.repartitionById(
        min(n_shards // _SHARDS_PER_TASK, _MAX_TASKS), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(find_runs, _RUN_SCHEMA)


def _find_hot_triggers(texts: DataFrame, n_docs: int, length: int) -> np.ndarray:
    """Find triggers with many distinct parse suffixes in a sample. This affects load balancing, not results."""
    spark = texts.sparkSession
    docs_per_partition = max(
        n_docs // settings.get_shuffle_partitions(spark), _SAMPLES_AT_THRESHOLD**2
    )
    threshold = min(
        docs_per_partition, settings.get_max_task_rows(spark), _MAX_SUFFIXES_PER_TRIGGER
    )
    sample_threshold = min(threshold, _SAMPLES_AT_THRESHOLD)

    def compute_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for runs in _parse_batches(batches, length, np.zeros(0, np.uint64)):
            yield pa.record_batch(
                {field: runs[field].astype(np.int64) for field in ("trigger", "name")}
            )

    hot_triggers = (
        texts.sample(sample_threshold / threshold, seed=0)
        .transform(map_batches, compute_fingerprints, "trigger long, name long")
        .groupBy("trigger")
        .agg(F.count_distinct("name").alias("n"))
        .where(F.col("n") >= sample_threshold)
        .orderBy(F.desc("n"))
        .limit(_MAX_HOT_TRIGGERS)
    )
    return np.sort(hot_triggers.toArrow()["trigger"].to_numpy().astype(np.uint64))


def _parse_batches(
    batches: Iterator[pa.RecordBatch], length: int, hot_triggers: np.ndarray
) -> Iterator[np.ndarray]:
    """Parse a task's documents, splitting long ones into overlapping chunks so each window is in exactly one."""
    for batch, block in iter_text_blocks(batches):
        for start, chunk in block.stretches(overlap=length - 1):
            yield _parse_suffixes(
                chunk, batch["doc_id"], block.offsets - start, length, hot_triggers
            )


def _parse_suffixes(
    texts: Texts,
    doc_ids: pa.Array,
    doc_offsets: np.ndarray,
    length: int,
    hot_triggers: np.ndarray,
) -> np.ndarray:
    """Return a fingerprinted run for each phrase in which a window starts, or one per window for hot triggers."""
    triggers = Triggers.within(length)
    parse = Parse.of(texts, triggers)
    last_window = np.minimum(
        parse.ends - triggers.width, texts.offsets[1:][parse.owners] - length
    )
    phrase_idx = np.flatnonzero(last_window >= parse.starts)
    starts = parse.starts[phrase_idx]
    ends = parse.ends[phrase_idx]
    text_idx = parse.owners[phrase_idx]
    counts = last_window[phrase_idx] - starts + 1
    trigger_hashes = texts.hashes(ends - triggers.width, ends)

    def build_runs(
        starts: np.ndarray,
        counts: np.ndarray | int,
        text_idx: np.ndarray,
        shard_keys: np.ndarray,
    ) -> np.ndarray:
        runs = np.zeros(len(starts), _RUN_DTYPE)
        runs["trigger"], runs["name"] = shard_keys, texts.hashes(
            starts, starts + counts + length - 1, seed=1
        )
        runs["doc_id"], runs["start"], runs["count"] = (
            doc_ids.take(text_idx),
            starts - doc_offsets[text_idx],
            counts,
        )
        return runs

    is_hot = np.searchsorted(hot_triggers, trigger_hashes, "right") > np.searchsorted(
        hot_triggers, trigger_hashes
    )
    phrase_runs = build_runs(
        starts[~is_hot], counts[~is_hot], text_idx[~is_hot], trigger_hashes[~is_hot]
    )
    if not is_hot.any():
        return phrase_runs
    windows = concat_ranges(starts[is_hot], counts[is_hot])
    window_runs = build_runs(
        windows,
        1,
        np.repeat(text_idx[is_hot], counts[is_hot]),
        texts.hashes(windows, windows + length),
    )
    return np.concatenate([phrase_runs, _mark_duplicate_runs(window_runs)])


def _buffer_runs(blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Buffer blocks of runs for map-side deduplication, so a frequent parse suffix is shuffled once per buffer."""
    buffer = bytearray()
    for runs in blocks:
        buffer += runs.tobytes()
        if len(buffer) >= _RUNS_PER_PORTION * _RUN_DTYPE.itemsize:
            yield np.frombuffer(buffer, _RUN_DTYPE)
            buffer = bytearray()
    if buffer:
        yield np.frombuffer(buffer, _RUN_DTYPE)


def _mark_duplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Mark all but the first occurrence of each parse suffix as duplicates, and merge adjacent duplicate runs."""
    match_idx = np.flatnonzero(is_duplicated(runs["name"]) & ~runs["repeats"])
    match_idx = match_idx[
        np.lexsort(
            [runs[key][match_idx] for key in ("start", "doc_id", "name", "trigger")]
        )
    ]
    is_repeat = runs["repeats"].copy()
    is_repeat[match_idx] = ~is_group_start(
        runs["trigger"][match_idx], runs["name"][match_idx]
    )
    repeats = runs[is_repeat]
    return np.concatenate(
        [
            runs[~is_repeat],
            _merge_repeated_runs(repeats["doc_id"], repeats["start"], repeats["count"]),
        ]
    )


def _merge_repeated_runs(
    doc_ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Build runs marked as duplicates, merging those that are adjacent within a document."""
    order = np.lexsort((starts, doc_ids))
    doc_ids = doc_ids[order]
    starts = starts[order]
    offsets = lengths_to_offsets(counts[order])
    group_starts = np.flatnonzero(is_group_start(doc_ids, starts - offsets[:-1]))
    runs = np.zeros(len(group_starts), _RUN_DTYPE)
    runs["doc_id"], runs["start"], runs["repeats"] = (
        doc_ids[group_starts],
        starts[group_starts],
        True,
    )
    runs["count"] = np.diff(offsets[group_starts], append=offsets[-1])
    return runs


def _serialize_runs(runs: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Serialize runs to one row per shard, transposed into byte planes for better shuffle compression."""
    order = np.argsort(shards.astype(np.uint32), kind="stable")
    group_starts = np.flatnonzero(is_group_start(shards[order]))
    parts = np.split(
        runs.view(np.uint8).reshape(len(runs), -1).take(order, axis=0), group_starts[1:]
    )
    payloads = pa.array([part.T.tobytes() for part in parts], pa.binary())
    return pa.record_batch(
        {"shard": shards[order[group_starts]].astype(np.int32), "runs": payloads}
    )


def _deserialize_runs(payloads: pa.ChunkedArray) -> np.ndarray:
    planes = [
        np.frombuffer(payload, np.uint8).reshape(_RUN_DTYPE.itemsize, -1)
        for payload in payloads.to_pylist()
    ]
    return (
        np.ascontiguousarray(np.concatenate(planes, axis=1).T).view(_RUN_DTYPE).ravel()
    )


def _runs_to_table(runs: np.ndarray) -> pa.Table:
    columns = {field: runs[field] for field in ("doc_id", "start", "count", "repeats")}
    return pa.table({**columns, "trigger": runs["trigger"].astype(np.int64)})


def _collect_runs_by_document(runs: DataFrame, *fields: str) -> DataFrame:
    """Collect each document's runs into a list. The list size is bounded by the document length."""
    by_document = runs.select("doc_id", *fields).repartition("doc_id").groupBy("doc_id")
    return by_document.agg(F.collect_list(F.struct(*fields)).alias("runs"))


def _get_run_byte_ranges(
    texts: Texts, runs: pa.ListArray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each run's text index and the start and end byte offsets of its windows within the block."""
    text_idx = np.repeat(np.arange(len(texts)), runs.value_lengths().fill_null(0))
    flat_runs = runs.flatten()
    starts = texts.offsets[text_idx] + flat_runs.field("start").to_numpy()
    return text_idx, starts, starts + flat_runs.field("count").to_numpy() + length - 1


def _verify_candidate_runs(
    texts: DataFrame, candidates: DataFrame, length: int
) -> DataFrame:
    """Fetch the text of the candidate runs and sort their suffixes to find the actual duplicates."""
    n_windows = candidates.agg(F.sum("count")).first()[0] or 0
    n_shards = _compute_shard_count(texts.sparkSession, n_windows, _WINDOWS_PER_SHARD)

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, block in iter_text_blocks(batches):
            text_idx, starts, ends = _get_run_byte_ranges(block, batch["runs"], length)
            yield pa.record_batch(
                {
                    "shard": (
                        batch["runs"].flatten().field("trigger").to_numpy() % n_shards
                    ).astype(np.int32),
                    "doc_id": batch["doc_id"].take(text_idx),
                    "start": batch["runs"].flatten().field("start"),
                    "excerpt": block.excerpts(starts, ends).to_arrow(),
                }
            )

    def verify_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        excerpts = Texts.of(shard["excerpt"])
        excerpt_idx, window_offsets = enumerate_segments(excerpts.lengths - length + 1)
        is_repeat = _find_duplicate_windows(
            excerpts, excerpts.offsets[excerpt_idx] + window_offsets, length
        )
        starts = (
            shard["start"].to_numpy()[excerpt_idx[is_repeat]]
            + window_offsets[is_repeat]
        )
        return _runs_to_table(
            _merge_repeated_runs(
                shard["doc_id"].to_numpy()[excerpt_idx[is_repeat]],
                starts,
                np.ones_like(starts),
            )
        )

    texts_with_runs = texts.join(
        _collect_runs_by_document(candidates, "start", "count", "trigger"),
        "doc_id",
        "left",
    )
    return _map_shards(
        map_batches(texts_with_runs, extract_excerpts, _EXCERPT_SCHEMA),
        n_shards,
        verify_shard,
    )


def _find_duplicate_windows(
    texts: Texts, positions: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of windows that are byte-identical to an earlier one. ``positions`` must be in corpus order."""
    order = argsort_suffixes(texts, positions, Triggers.within(length))
    windows = extract_windows(texts, positions[order], length)
    group_starts = np.flatnonzero(
        np.append(True, (windows[1:] != windows[:-1]).any(axis=1))
    )
    is_repeat = np.ones(len(positions), bool)
    is_repeat[np.minimum.reduceat(order, group_starts)] = False
    return is_repeat


def _remove_repeated_spans(
    texts: Texts, duplicate_runs: pa.ListArray, length: int, whole_characters: bool
) -> dict[str, np.ndarray | pa.Array]:
    _, starts, ends = _get_run_byte_ranges(texts, duplicate_runs, length)
    boundaries = np.concatenate([starts, ends])
    order = np.argsort(boundaries)
    depth = lengths_to_offsets(np.where(order < len(starts), 1, -1))
    is_removed = np.repeat(
        depth > 0, np.diff(boundaries[order], prepend=0, append=len(texts.data))
    )
    if whole_characters:
        continuation_idx = np.flatnonzero(~texts.starts_character())
        while len(
            split_idx := continuation_idx[
                is_removed[continuation_idx] != is_removed[continuation_idx - 1]
            ]
        ):
            is_removed[split_idx] = is_removed[split_idx - 1] = False
    starts, ends = texts.runs(is_removed)
    doc_offsets = texts.offsets[texts.owners(starts)]
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    n_removed = texts.count(is_removed)
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "removed": to_list_array(spans, np.searchsorted(starts, texts.offsets)),
        "kept_bytes": Texts(
            texts.data[~is_removed], lengths_to_offsets(texts.lengths - n_removed)
        ).to_arrow(),
    }
