"""Tests for validating and splitting JSON pages. The malformed pages are synthetic."""

import json

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from lauter.functions.json_text import (
    count_objects,
    extract_field_values,
    extract_member_types,
    outline_of,
    split_objects,
    split_parts,
    to_json_line,
)
from tests.support import apply_column_function

JSON_TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    list: "array",
    dict: "object",
    type(None): "null",
}

words = st.text('ab"\\{}[],: \né🍺 ', max_size=6)
scalars = st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30) | words
nested = st.recursive(
    scalars, lambda v: st.lists(v) | st.dictionaries(words, v), max_leaves=4
)
objects = st.dictionaries(words, nested, max_size=4)
pages = st.lists(st.lists(objects, max_size=3), min_size=8, max_size=12)


@given(pages, st.sampled_from([None, 1]), st.booleans())
def test_counts_and_splits_objects_in_valid_pages(
    spark, payloads, indent, ensure_ascii
):
    bodies = [
        json.dumps(page, indent=indent, ensure_ascii=ensure_ascii) for page in payloads
    ]
    assert apply_column_function(spark, count_objects, bodies) == [
        len(page) for page in payloads
    ]
    split_pages = apply_column_function(spark, split_objects, bodies)
    assert [list(map(json.loads, page)) for page in split_pages] == payloads


@given(
    st.lists(objects, min_size=10, max_size=20),
    st.sampled_from([None, 1]),
    st.booleans(),
)
def test_extracts_member_names_and_types(spark, records, indent, ensure_ascii):
    texts = [
        json.dumps(record, indent=indent, ensure_ascii=ensure_ascii)
        for record in records
    ]
    actual = apply_column_function(
        spark, lambda column: extract_member_types(outline_of(column)), texts
    )
    expected = [
        {k: JSON_TYPE_NAMES.get(type(v), "number") for k, v in record.items()}
        for record in records
    ]
    assert list(map(dict, actual)) == expected


def test_count_is_null_unless_body_is_valid_array_of_objects(spark):
    bodies = [
        *(
            None,
            "",
            " ",
            "null",
            "<html>",
            "{}",
            "[1]",
            "[null]",
            "[{}, []]",
            '["{}"]',
            "[",
            "[{}",
        ),
        *(
            "[{}] x",
            "[{}]]",
            "[{}][{}]",
            "[{},]",
            "[,{}]",
            "[{}{}]",
            "[{]]",
            '[{"a": [}}]',
            "[,]",
        ),
        *(
            '[{"a"}]',
            '[{"a": 1,}]',
            "[{'a': 1}]",
            "[{a: 1}]",
            '[{"a": NaN}]',
            '[{"a": 01}]',
        ),
        *(
            '[{"a": tru}]',
            '[{"a": "\\x"}]',
            '[{"a": "\t"}]',
            '[{"a": {"b": [1 2]}}]',
            "[{}]\f",
        ),
    ]
    assert dict(
        zip(bodies, apply_column_function(spark, count_objects, bodies))
    ) == dict.fromkeys(bodies)


def test_handles_large_and_deeply_nested_pages(spark):
    large_page = json.dumps(
        [{"name": '\\"' * 50_000}] + [{"id": n} for n in range(50_000)]
    )
    nested_page = '[{"a":' + "[" * 900 + "]" * 900 + "}]"
    assert apply_column_function(
        spark, count_objects, [large_page, large_page[:-1], nested_page]
    ) == [50_001, None, 1]
    assert list(
        map(len, apply_column_function(spark, split_objects, [large_page, nested_page]))
    ) == [50_001, 1]


def test_to_json_line_preserves_number_formatting_and_escapes(spark):
    texts = ['{"x":\r\n1.50e0, "é": "\\u00e9"}', "{\n}"]
    lines = apply_column_function(
        spark, lambda column: to_json_line(column, n=lit(7)), texts
    )
    assert lines == [
        '{"n":7,"record":{"x":  1.50e0, "é": "\\u00e9"}}',
        '{"n":7,"record":{ }}',
    ]


def test_duplicate_key_uses_last_occurrence(spark):
    text = '{"a": 1, "A": [], "\\u0061": "one"}'
    (members,) = apply_column_function(
        spark, lambda column: extract_member_types(outline_of(column)), [text]
    )
    assert sorted(members) == [("A", "array"), ("a", "string")]


def test_splits_deeply_nested_records_and_extracts_top_level_types(spark):
    inner_json = '[{"p": 1}, {"inner": true, "id": 5}]'
    nested_json = (
        '{"id": "é", "deep": '
        + '{"a": [' * 250
        + inner_json
        + "]}" * 250
        + ', "last": null}'
    )
    assert apply_column_function(
        spark, split_objects, [f"[{nested_json} ,\n{{}}]"]
    ) == [[nested_json, "{}"]]
    (members,) = apply_column_function(
        spark, lambda column: extract_member_types(outline_of(column)), [nested_json]
    )
    assert dict(members) == {"id": "string", "deep": "object", "last": "null"}


def test_splits_only_on_top_level_commas(spark):
    texts = ["[]", " { } ", '[1.0, "🍺,\\"]" , [2,{"a":3}]]', '{"a,": [1,2],"b":"["}']
    assert apply_column_function(spark, split_parts, texts) == [
        [],
        [],
        ["1.0", '"🍺,\\"]"', '[2,{"a":3}]'],
        ['"a,": [1,2]', '"b":"["'],
    ]


def test_extract_field_values_preserves_number_formatting(spark):
    bodies = [
        '[{"id": "a"}, {"id": null}, {}]',
        '[{"id": 1.0}, {"id": 1.00}, {"x": {"id": 2}}, {"id": 3, "id": "\\u00e9\\""}, {"id": ""}]',
        '[{"\\u0069d": 1e1}]',
    ]
    assert apply_column_function(
        spark, lambda column: extract_field_values(column, "id"), bodies
    ) == [
        ["a", None, None],
        ["1.0", "1.00", None, 'é"', ""],
        ["1e1"],
    ]
