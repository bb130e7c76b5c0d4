"""Tests for size limits on the Arrow batches passed to Python workers."""

from __future__ import annotations

from pyspark.sql import functions as F

from trovemark.llm.slabs import BATCH_BYTES_SETTING, MAX_BATCH_BYTES, map_batches


def test_batches_respect_max_bytes_unless_session_overrides_limit(spark):
    def get_max_sizes(session) -> tuple[int, int]:
        def measure_sizes(batch_slice):
            return {
                "slab": [batch_slice.nbytes],
                "batch": [batch_slice.get_total_buffer_size()],
            }

        df = session.range(1000, 3000, numPartitions=1).select(
            F.repeat("id", 1000).alias("text")
        )
        sizes_df = map_batches(df, measure_sizes, "slab bigint, batch bigint")
        return sizes_df.agg(F.max("slab"), F.max("batch")).first()

    assert max(get_max_sizes(spark.newSession())) <= MAX_BATCH_BYTES
    high_limit_session = spark.newSession()
    high_limit_session.conf.set(BATCH_BYTES_SETTING, "64m")
    slice_bytes, batch_bytes = get_max_sizes(high_limit_session)
    assert slice_bytes <= MAX_BATCH_BYTES < batch_bytes
