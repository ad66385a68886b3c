"""Write a stream to a study store with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from assaylake.errors import ConcurrentUpdate, StudyError
from assaylake.schema import Table
from assaylake.sources.store import StudyStore, Transaction


@dataclass(frozen=True)
class Inbox:
    """A landing folder for Parquet files of delivered lines.

    With a trigger ``interval`` such as ``"1 minute"``, a job keeps polling the folder. Without one, it
    processes the available files and stops. Spark tracks each file name until the file is ``max_file_age``
    older than the newest, by modification time, and ignores files that old from then on. The default of
    100 years allows backfilling archived files that keep their original modification times.
    """

    folder: str
    interval: str | None = None
    max_files_per_batch: int = 1000
    max_file_age: str = "36500d"
    max_folders_per_table: int = 32

    def lines(self, spark: SparkSession, table: Table) -> DataFrame:
        """Read incoming lines as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.max_files_per_batch, maxFileAge=self.max_file_age
        )
        return reader.schema(table.ddl).parquet(self.folder)


def start_streaming_job(
    name: str,
    store: StudyStore,
    inbox: Inbox,
    stream_df: DataFrame,
    write_batch: Callable[[Transaction, DataFrame], object],
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch of new or updated rows to ``write_batch``.

    The checkpoint is stored inside the study, so a restarted job resumes where it stopped. Spark may
    then replay the last batch. Writes are idempotent: the batch id is committed atomically with its
    rows, so a replay is detected and writes nothing. Output tables are compacted when they exceed the
    folder limit, which keeps both the folder count and the cost of a commit bounded.
    """
    progress_key = f"stream:{name}"
    checkpoint = f"{store.location}/checkpoints/{name}"
    if progress_key in store.snapshot().marks and not store.files.exists(checkpoint):
        raise StudyError(
            f"the checkpoint {checkpoint} is gone, so {name} cannot tell what it has read"
        )

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.snapshot().marks.get(progress_key, -1):
            # Spark rebuilds a replayed batch's state only if its rows are consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.transaction() as transaction:
            write_batch(transaction, batch_df)
            transaction.mark(progress_key, batch_id)
        latest = store.snapshot()
        changed_tables = (
            name
            for name, segments in latest.segments.items()
            if segments != transaction.base.segments.get(name)
        )
        if tables_to_compact := [
            name
            for name in changed_tables
            if len(latest.segments[name]) > inbox.max_folders_per_table
        ]:
            # If a concurrent write conflicts with compaction, the next batch retries it.
            with suppress(ConcurrentUpdate):
                store.compact(*map(latest.table, tables_to_compact), only_small=True)

    trigger = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()
