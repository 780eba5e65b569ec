"""Corpus processing jobs, each run over the full tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, crc32, length, lit, xxhash64

from lauter.llm.decontamination import Decontaminator
from lauter.llm.inputs import (
    BYTE_LEVEL_TOKENIZER,
    PIECE_MODEL,
    load_corpus_table,
    resample_by_quality_labels,
    learn_rules_from_labels,
    resolve_tokenizer_path,
)
from lauter.llm.jaccard import JaccardJoin
from lauter.llm.pieces import encode_pieces
from lauter.llm.sharding import assign_shards, write_shards
from lauter.llm.token_store import TokenStore
from lauter.llm.web_archive import WebArchive
from lauter.sources.scratch import scratch_path


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to its text."""
    return encode_pieces(
        load_corpus_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(PIECE_MODEL),
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all documents as token ids and read back each one's offset, length and checksum."""
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    documents = load_corpus_table(spark, data_dir, "documents")
    store.write(documents, resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER), end_id=0)
    return store.checksums()


def importance_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and flag the ones resampling keeps."""
    return resample_by_quality_labels(
        load_corpus_table(spark, data_dir, "documents"), data_dir
    ).verdicts()


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, with the item and the match position."""
    decontaminator = Decontaminator(load_corpus_table(spark, data_dir, "benchmark"))
    return decontaminator.matches(load_corpus_table(spark, data_dir, "documents"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into eight shards balanced by row count and summarize each stored row."""
    documents = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    sharded = assign_shards(documents, ["doc_id", xxhash64("text")], shards=8)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(sharded, scratch_path(spark, "shards")).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin(load_corpus_table(spark, data_dir, "documents")).classes()


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, quality filter result and first matching learned rule."""
    documents = load_corpus_table(spark, data_dir, "documents")
    verdicts = learn_rules_from_labels(spark, data_dir).verdicts(documents)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC, look up each URL in the index and return its record metadata."""
    pages = load_corpus_table(spark, data_dir, "pages")
    archive = WebArchive(spark, scratch_path(spark, "archive"))
    archive.write(pages, captured_at=datetime.now(UTC))
    payload_size = length("payload").cast("long").alias("payload_bytes")
    return archive.read_urls(pages).select(
        "page_id", payload_size, "payload_digest", "record_type", "refers_to"
    )
