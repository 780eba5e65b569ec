"""Load corpus job inputs from the data and tokenizer directories."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col

from lauter.errors import MissingSettingError
from lauter.llm.documents import sample_labelled_texts
from lauter.llm.importance import ImportanceModel, Resample
from lauter.llm.quality_rules import QualityRules

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

_TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def load_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(_TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise MissingSettingError(
            f"set {_TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return f"{tokenizer_dir}/{filename}"


def resample_by_quality_labels(
    documents: DataFrame, data_dir: str, max_examples: int = 100_000
) -> Resample:
    """Sample documents similar to those labelled high quality in ``data_dir``.

    The target corpus is the high-quality subset of up to ``max_examples`` labelled documents, and
    its proportion of them is the minimum sampling fraction. If the target is empty, every document
    with at least one token is selected.
    """
    spark = documents.sparkSession
    labels = _load_quality_labels(spark, data_dir)
    labelled_df = sample_labelled_texts(
        load_corpus_table(spark, data_dir, "documents"), labels, max_examples
    )
    positive_rate = labelled_df.agg(avg(col("good").cast("int"))).first()[0]
    model = ImportanceModel.fit(labelled_df.filter("good"), documents)
    return Resample.draw(documents, model, least_share=positive_rate or 1.0)


def learn_rules_from_labels(spark: SparkSession, data_dir: str) -> QualityRules:
    """Learn quality rules from the labelled documents in ``data_dir``."""
    labels = _load_quality_labels(spark, data_dir)
    return QualityRules().learn(load_corpus_table(spark, data_dir, "documents"), labels)


def _load_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    is_high_quality = (col("quality") == 1).alias("good")
    return load_corpus_table(spark, data_dir, "labels").select(
        "doc_id", is_high_quality
    )
