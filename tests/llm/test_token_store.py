"""Tests for stored token ids against a reference tokenizer and the layout selective reads need."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from lauter.llm.inputs import (
    BYTE_LEVEL_TOKENIZER,
    load_corpus_table,
    resolve_tokenizer_path,
)
from lauter.llm.queries import stored_token_ids
from lauter.llm.token_store import StorageLayout, TokenStore
from lauter.llm.tokenizing import SharedTokenizer
from tests import support
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    add_conflicting_columns,
)
from tests.support import list_parquet_files, get_executed_plan, values

EOS_TOKEN_ID = 7
FRAGMENTS = [
    " ",
    "\n",
    " the",
    " voilà",
    "я",
    "日",
    "×",
    "7",
    "'s",
    ". ",
    ", ",
    "!",
    "<|endoftext|>",
]
ROWS = [
    (None, "no id"),
    (-1, "twice"),
    (-1, "twice"),
    *enumerate(EDGE_CASE_TEXTS),
    (99, " ".join(generate_words(0, 30_000))),
    *((n, " ".join(generate_words(n, 60))) for n in range(100, 700)),
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER))


@pytest.fixture(scope="module", params=[BYTE_LEVEL_TOKENIZER, "word_bpe_49k.json"])
def tokenizers(request, spark):
    reference = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return reference, SharedTokenizer(spark, reference.to_str())


@pytest.fixture(scope="module", params=["dictionary", "delta"])
def encoding(request):
    return request.param


@pytest.fixture(scope="module")
def store(spark, encoding, tmp_path_factory):
    store = TokenStore(spark, f"{tmp_path_factory.mktemp('tokens')}/store")
    documents_df = add_conflicting_columns(
        make_documents_df(spark, ROWS[::-1]), "ids", "part", "start"
    )
    layout = StorageLayout(
        encoding, row_group_bytes=20_000, page_bytes=2_000, page_rows=8
    )
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with support.settings(spark, shuffle_conf):
        store.write(
            documents_df,
            resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER),
            EOS_TOKEN_ID,
            layout,
        )
    return store


def expected_rows(tokenizer, rows, eos_token_id):
    token_ids = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [eos_token_id]
        for _, text in rows
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    return [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, token_ids)
    ]


def test_stores_sample_documents_in_order(spark, data_root, library):
    data_dir = f"{data_root}/sf0.001"
    texts = values(load_corpus_table(spark, data_dir, "documents"), "doc_id", "text")
    assert values(stored_token_ids(spark, data_dir)) == [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in expected_rows(library, texts, 0)
    ]


@settings(max_examples=300)
@given(
    st.lists(
        st.text("ab's1.é \n\t\r\u00a0\u2028\u3000\x85\x1f", max_size=16), min_size=1
    )
)
def test_per_word_encoding_preserves_token_ids(tokenizers, texts):
    reference, shared_tokenizer = tokenizers
    expected = [
        encoded.ids
        for encoded in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids.tolist() for ids in shared_tokenizer.encode(pa.array(texts))
    ] == expected


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), min_size=1)
)
def test_splitting_before_punctuation_preserves_token_ids(tokenizers, texts):
    reference, shared_tokenizer = tokenizers
    expected = [
        encoded.ids
        for encoded in reference.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        ids.tolist() for ids in shared_tokenizer.encode(pa.array(texts))
    ] == expected


def test_does_not_merge_across_word_boundaries(spark):
    # Synthetic vocabulary whose only BPE merge would join a word to the following space.
    vocabulary = {token: n for n, token in enumerate([*ByteLevel.alphabet(), "aĠ"])}
    reference = Tokenizer(BPE(vocabulary, [("a", "Ġ")]))
    reference.pre_tokenizer = ByteLevel(add_prefix_space=False)
    (ids,) = SharedTokenizer(spark, reference.to_str()).encode(
        pa.array(["la ba ca da"])
    )
    assert ids.tolist() == reference.encode("la ba ca da").ids


def test_stores_edge_case_rows_without_data_loss(store, library):
    assert values(store.read()) == expected_rows(library, ROWS, EOS_TOKEN_ID)


def test_parquet_files_have_configured_encoding_row_groups_and_page_indexes(
    store, encoding
):
    files = sorted(list_parquet_files(f"{store.path}/tokens"))
    assert len(files) == 3
    assert pq.read_table(files)["doc_id"].to_pylist() == [doc_id for doc_id, _ in ROWS]
    metadata = pq.read_metadata(files[-1])
    assert metadata.num_row_groups > 1
    doc_id_column = metadata.row_group(0).column(0)
    ids_column = metadata.row_group(0).column(4)
    expected = {"dictionary": "RLE_DICTIONARY", "delta": "DELTA_BINARY_PACKED"}
    assert expected[encoding] in ids_column.encodings
    assert doc_id_column.has_column_index and ids_column.has_offset_index


def test_reads_use_predicate_pushdown_and_column_pruning(store, library):
    filtered_df = store.read().filter("doc_id = 333")
    assert values(filtered_df) == [
        row for row in expected_rows(library, ROWS, EOS_TOKEN_ID) if row[0] == 333
    ]
    plan = get_executed_plan(filtered_df.drop("ids"))
    assert "EqualTo(doc_id,333)" in plan and "ids:array" not in plan


def test_reads_spans_across_document_and_file_boundaries(store, library):
    all_ids = list(
        chain.from_iterable(
            row[-1] for row in expected_rows(library, ROWS, EOS_TOKEN_ID)
        )
    )
    size = len(all_ids)
    for start, stop in [
        (1, 2),
        (size // 3, size - 9),
        (size - 3, size + 5),
        (size, size + 1),
    ]:
        span_rows = values(store.read_span(start, stop), "start", "ids")
        assert (
            list(chain.from_iterable(ids for _, ids in span_rows))
            == all_ids[start:stop]
        )


def test_empty_input_writes_empty_store_and_overwrite_fails(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    tokenizer_path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER)
    store.write(make_documents_df(spark, []), tokenizer_path, EOS_TOKEN_ID)
    assert store.checksums().collect() == []
    with pytest.raises(Exception, match="already exists"):
        store.write(make_documents_df(spark, []), tokenizer_path, EOS_TOKEN_ID)
