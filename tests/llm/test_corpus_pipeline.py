"""End-to-end pipeline tests on a synthetic corpus with injected defects."""

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from lauter.llm.inputs import PIECE_MODEL, load_corpus_table, resolve_tokenizer_path
from lauter.sources.scratch import materialize
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    table,
    add_conflicting_columns,
)
from tests.support import values

CLEAN_TEXTS = {n: " ".join(generate_words(n, 300)) for n in range(120)}
BENCHMARK_ITEM = " ".join(generate_words(1000, 25))
DROPPED_BY_STAGE = {
    "quality_classifier": {
        200: None,
        201: "",
        **{n: "!! ".join(generate_words(n, 300)).upper() for n in range(210, 250)},
    },
    "quality_rules": {
        300: " ".join(generate_words(300, 19)),
        301: " ".join(generate_words(301, 150) * 2),
    },
    "near_duplicates": {
        None: CLEAN_TEXTS[3],
        400: CLEAN_TEXTS[1],
        401: f"{CLEAN_TEXTS[2]} kalo",
    },
    "decontamination": {500: f"{' '.join(generate_words(500, 300))} {BENCHMARK_ITEM}"},
}


def write_corpus(spark, output_dir, rows):
    labels = [
        (n, int(n in CLEAN_TEXTS), None)
        for n in [*range(0, 120, 2), *range(210, 250, 2)]
    ]
    tables = {
        "documents": add_conflicting_columns(
            make_documents_df(spark, rows), "kept", "size", "words", "ids"
        ),
        "labels": table(spark, labels, "doc_id long, quality int, toxic int"),
        "benchmark": table(spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


@pytest.fixture
def data_dir(spark, tmp_path):
    bad_rows = [row for rows in DROPPED_BY_STAGE.values() for row in rows.items()]
    return write_corpus(
        spark, tmp_path, [*CLEAN_TEXTS.items(), (0, CLEAN_TEXTS[0]), *bad_rows]
    )


def test_each_stage_drops_only_expected_documents(spark, data_dir):
    documents = load_corpus_table(spark, data_dir, "documents")
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = materialize(stage(spark, documents, data_dir))
        assert filtered_df.dtypes == documents.dtypes
        dropped = set(values(documents)) - set(values(filtered_df))
        assert {row[0] for row in dropped} == set(DROPPED_BY_STAGE[name])
        documents = filtered_df
    tokenizer = SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))
    expected = [
        (doc_id, tokenizer.encode(text)) for doc_id, text in CLEAN_TEXTS.items()
    ]
    assert values(encode(spark, documents, data_dir), "doc_id", "ids") == expected


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
