from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

from assaylake.llm.frames import BATCH_BYTES, BATCH_BYTES_SETTING, map_batches


def collect_batch_sizes(spark, n_texts: int, text_length: int) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    texts = spark.range(n_texts, numPartitions=1).select(
        F.repeat(F.lit("x"), text_length).alias("text")
    )
    return [
        row.size for row in map_batches(texts, measure_batches, "size long").collect()
    ]


def test_batches_respect_byte_limit_without_splitting_oversized_text(spark):
    session = spark.newSession()
    sizes = collect_batch_sizes(session, 1000, 10_000)
    assert sum(sizes) == 10_000_000 and max(sizes) <= BATCH_BYTES + 10_000
    assert collect_batch_sizes(session, 2, 3 * BATCH_BYTES) == [3 * BATCH_BYTES] * 2


def test_session_batch_limit_overrides_default(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_SETTING, 8 * BATCH_BYTES)
    assert collect_batch_sizes(session, 1000, 10_000) == [10_000_000]
