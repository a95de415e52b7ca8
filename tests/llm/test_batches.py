"""Tests for the size limit on Arrow batches sent to Python workers."""

import pytest
from pyspark.sql import functions as F

from tillflow.llm.batches import map_batches

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.mark.parametrize(("chosen", "megabytes"), [(None, 7), ("2m", 2)])
def test_batch_size_limit_applies_under_lazy_evaluation(spark, chosen, megabytes):
    def get_batch_sizes(batches):
        yield ([batch.nbytes for batch in batches],)

    session = spark.newSession()
    if chosen:
        session.conf.set(MAX_BATCH_BYTES_KEY, chosen)
    texts_df = session.range(0, 2000, numPartitions=1).select(
        F.repeat(F.lit("x"), 10_000)
    )
    max_bytes = (
        map_batches(texts_df, get_batch_sizes, "size long")
        .agg(F.max("size"))
        .first()[0]
    )
    assert max_bytes == pytest.approx(megabytes * 2**20, rel=0.02)
