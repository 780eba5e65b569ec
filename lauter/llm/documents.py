"""Filter and sample documents with narrow lookup tables to avoid shuffling their text."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from lauter.session import preferring
from lauter.sources.scratch import materialize

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ("doc_id", "text_hash")

# At this many rows of a few numeric columns, the broadcast hash table takes about 50 MB.
_MAX_BROADCAST_DOCUMENTS = 500_000

# Spark's default batches hold thousands of rows and assume rows much smaller than documents.
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_BATCH_CONF = {
    _ARROW_BATCH_BYTES_KEY: "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Use Parquet reader and Arrow batches of a few megabytes for jobs run in this context."""
    return preferring(spark, _SMALL_BATCH_CONF)


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size for the session unless one is already configured.

    Lazy results are evaluated after any ``small_batches`` block has exited. Their batches are
    allocated off-heap, where the default size uses hundreds of megabytes per running task.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(
            _ARROW_BATCH_BYTES_KEY, _SMALL_BATCH_CONF[_ARROW_BATCH_BYTES_KEY]
        )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Project documents to ``doc_id``, ``text_hash`` and ``text``."""
    return documents.select("doc_id", xxhash64("text").alias("text_hash"), "text")


def join_on_document_key(
    documents: DataFrame, lookup_df: DataFrame, how: str, entries: Column | None = None
) -> DataFrame:
    """Join documents to a lookup table of ``DOCUMENT_KEY`` and at most a few numeric columns.

    The lookup table is materialized and counted, then broadcast if small and shuffled otherwise.
    If its rows contain arrays, ``entries`` gives each row's count towards the broadcast limit.
    """
    lookup_df = materialize(lookup_df)
    size = (
        lookup_df.count()
        if entries is None
        else lookup_df.agg(F.sum(entries)).first()[0] or 0
    )
    if size <= _MAX_BROADCAST_DOCUMENTS:
        lookup_df = broadcast(lookup_df)
    same_id = documents["doc_id"].eqNullSafe(lookup_df["doc_id"])
    same_text = xxhash64(documents["text"]) == lookup_df["text_hash"]
    joined_df = documents.join(lookup_df, same_id & same_text, how)
    return joined_df.drop(lookup_df["doc_id"], lookup_df["text_hash"])


def sample_training_labels(
    labels: DataFrame, key_col: str, label_col: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` keys by hash order, each with its boolean label.

    Null keys, null labels and keys with conflicting labels are ignored.
    """
    return (
        labels.filter(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min(label_col).alias("lowest"), F.max(label_col).alias("highest"))
        .filter(col("lowest") == col("highest"))
        .orderBy(xxhash64(key_col), key_col)
        .limit(max_rows)
        .select(key_col, col("lowest").alias(label_col))
    )


def sample_labelled_texts(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the ``good`` label, sampled by ``sample_training_labels``."""
    sample_df = materialize(sample_training_labels(labels, "doc_id", "good", max_rows))
    if max_rows <= _MAX_BROADCAST_DOCUMENTS:
        sample_df = broadcast(sample_df)
    return documents.select("doc_id", "text").join(sample_df, "doc_id")
