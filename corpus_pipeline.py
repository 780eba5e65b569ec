"""Convert raw documents to training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage takes a session, the previous stage's output and the data directory, which provides the
labels and the benchmark. Every stage except the last only filters rows, leaving all columns and
values unchanged. The first stage drops null, empty and blank texts. Duplicate rows and rows with a
null id go through the quality filters like any other, and near-duplicate removal keeps one of them.
Empty input produces empty output.

The first and last stages lower the session's Arrow batch size unless it is already configured.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from lauter.llm.decontamination import Decontaminator
from lauter.llm.documents import set_default_arrow_batch_size
from lauter.llm.inputs import (
    PIECE_MODEL,
    load_corpus_table,
    resample_by_quality_labels,
    learn_rules_from_labels,
    resolve_tokenizer_path,
)
from lauter.llm.jaccard import JaccardJoin
from lauter.llm.pieces import encode_pieces
from lauter.session import build_session
from lauter.sources.scratch import materialize


def keep_resampled(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled as high quality."""
    set_default_arrow_batch_size(spark)
    return resample_by_quality_labels(docs, sf_dir).keep(docs)


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass both the fixed quality rules and those learned from the labels."""
    return learn_rules_from_labels(spark, sf_dir).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return JaccardJoin(docs).one_of_each_class()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator(load_corpus_table(spark, sf_dir, "benchmark")).clean(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    set_default_arrow_batch_size(spark)
    return encode_pieces(docs, resolve_tokenizer_path(PIECE_MODEL))


STAGES = [
    ("quality_classifier", keep_resampled),
    ("quality_rules", keep_by_rules),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = load_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder for the Parquet table of token ids"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
