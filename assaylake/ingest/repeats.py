"""Exclude files from a delivery if loading them would duplicate measurements or annotations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.ingest.quarantine import MISSING_FILE, missing_file_rejects
from assaylake.model import Delivery
from assaylake.operators.skew import lookup
from assaylake.quality.resent_files import find_duplicate_files
from assaylake.schema import INPUT_FILES, REJECTS
from assaylake.sources.store import Transaction
from assaylake.workspace import materialize

_FILE_KEYS = ["source", "file_path"]


def deduplicate_files(
    delivery: Delivery, loaded_files: DataFrame | None = None
) -> Delivery:
    """Keep only the first of each group of identical files, or none if a later copy is in ``loaded_files``."""
    duplicates = find_duplicate_files(delivery.lines())
    excluded_ids = duplicates.select("file_id")
    if loaded_files is not None:
        excluded_ids = excluded_ids.union(
            duplicates.join(loaded_files, "file_id", "left_semi")
            .select("original_file_id")
            .distinct()
        )
    return exclude_files(delivery, excluded_ids)


def find_loaded_files(delivery: Delivery, transaction: Transaction) -> DataFrame:
    """Return the ``file_id`` of each delivered file that is already loaded, matched by source and path.

    A file previously reported missing is treated as loaded only while it is still missing.
    """
    registered_files = transaction.read(INPUT_FILES).select(*_FILE_KEYS)
    reported_missing = (
        transaction.read(REJECTS)
        .where(F.col("reason") == MISSING_FILE)
        .select("source", "raw")
    )
    loaded_files = delivery.files.join(
        registered_files.exceptAll(reported_missing), _FILE_KEYS, "left_semi"
    )
    still_missing = (
        missing_file_rejects(delivery)
        .withColumnRenamed("raw", "file_path")
        .join(registered_files, _FILE_KEYS, "left_semi")
    )
    return materialize(
        loaded_files.select("file_id").union(still_missing.select("file_id"))
    )


def exclude_files(delivery: Delivery, file_ids: DataFrame) -> Delivery:
    """Return the delivery with the given files removed from both its file list and its lines."""
    file_ids = materialize(file_ids)
    return delivery.transform(lambda df: lookup(df, file_ids, ["file_id"], "left_anti"))
