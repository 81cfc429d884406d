"""Tests that texts reach the workers intact, in size-limited Arrow batches."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from acequia.llm.batches import (
    ARROW_BATCH_BYTES,
    ARROW_BATCH_BYTES_CONF,
    map_text_batches,
)
from acequia.session import create_isolated_session

TEXT_BYTES = 100_000


@pytest.mark.parametrize("own_limit", [None, 500_000])
def test_batch_size_respects_session_limit_or_default(spark, own_limit):
    session = create_isolated_session(
        spark.newSession(),
        {ARROW_BATCH_BYTES_CONF: str(own_limit)} if own_limit else {},
    )
    texts_df = session.range(0, 200, 1, 1).select(
        F.repeat(F.lit("x"), TEXT_BYTES).alias("text")
    )

    def count_rows(batches):
        return (pa.record_batch({"rows": [batch.num_rows]}) for batch in batches)

    row_counts = [
        row.rows
        for row in map_text_batches(texts_df, count_rows, "rows bigint").collect()
    ]
    assert sum(row_counts) == 200
    assert max(row_counts) * TEXT_BYTES == pytest.approx(
        own_limit or ARROW_BATCH_BYTES, abs=TEXT_BYTES
    )
