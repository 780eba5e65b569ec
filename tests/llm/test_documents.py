"""Test the size of the Arrow batches used to send texts to Python workers."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, repeat

from lauter.llm.documents import set_default_arrow_batch_size


def measure_max_batch_rows(session):
    def count_batch_rows(batches):
        return (pa.record_batch([[len(batch)]], ["rows"]) for batch in batches)

    one_mb_text = repeat((col("id") % 10).cast("string"), 1 << 20)
    texts_df = session.range(20, numPartitions=1).select(one_mb_text.alias("text"))
    return (
        texts_df.mapInArrow(count_batch_rows, "rows long").agg(F.max("rows")).first()[0]
    )


def test_default_limits_arrow_batches_to_a_few_megabytes(spark):
    session = spark.newSession()
    set_default_arrow_batch_size(session)
    assert measure_max_batch_rows(session) <= 5


def test_preserves_explicitly_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    set_default_arrow_batch_size(session)
    assert measure_max_batch_rows(session) == 20
