"""Tests that JSON files are read in full or rejected. All inputs, valid or corrupt, are synthetic."""

import json
from unittest import mock

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.types import StructType

from lauter.errors import CorruptSnapshotError
from lauter.session import preferring
from lauter.sources import json_files

RECORDS = [{"id": f'{n} ]}} "[" \\', "more": {"list": [n, {}]}} for n in range(40)]
PRETTY_JSON = json.dumps(RECORDS, indent=2)
JSON_LINES = [json.dumps(record) for record in RECORDS]

UNBALANCED_JSON_CASES = {
    "first line cut": "\n".join([JSON_LINES[0][:-1], *JSON_LINES[1:]]),
    "last line cut": "\n".join([*JSON_LINES, JSON_LINES[0][:12]]),
    "array cut": PRETTY_JSON[:-1],
    "two arrays": f"{PRETTY_JSON}{PRETTY_JSON}",
    "trailing word": f"{PRETTY_JSON}\nrest",
    "trailing bracket": f"{PRETTY_JSON}]",
}
MALFORMED_JSON_CASES = {
    "no comma": '[\n{"id": "a"}\n{"id": "b"}\n]',
    "single quotes": "[\n{'id': 'a'}\n]",
    "not a number": '[\n{"other": NaN}\n]',
    "null element": '[\n{"id": "a"},\nnull\n]',
    "number element": '[\n{"id": "a"},\n1\n]',
    "nested array": '[\n[{"id": "a"}]\n]',
    "null alone": "null",
}


@pytest.fixture
def read_ids(spark, tmp_path):
    """Yield a helper that reads text as a file with many input splits and fails on wholetext reads."""
    read_text = DataFrameReader.text

    def read_lines_only(reader, path, wholetext=False, **options):
        assert not wholetext
        return read_text(reader, path, **options)

    def write_and_read_ids(text):
        path = tmp_path / "records.json"
        path.write_bytes(text.encode())
        records_df = json_files.read_json_file(
            spark, str(path), StructType.fromDDL("id string")
        )
        return [row.id for row in records_df.orderBy("page", "position").collect()]

    with (
        preferring(spark, {"spark.sql.files.maxPartitionBytes": "700"}),
        mock.patch.object(DataFrameReader, "text", read_lines_only),
    ):
        yield write_and_read_ids


def test_multiline_json_is_read_in_order(read_ids):
    ids = [record["id"] for record in RECORDS]
    assert read_ids(PRETTY_JSON) == ids
    assert read_ids("\ufeff\r\n[" + ",\r\n".join(JSON_LINES) + "] \r\n\r\n") == ids
    assert read_ids(json.dumps(RECORDS[0], indent=2)) == ids[:1]


@pytest.mark.parametrize("damage", UNBALANCED_JSON_CASES)
def test_rejects_truncated_or_trailing_content_before_single_task_parse(
    read_ids, damage
):
    with mock.patch.object(json_files, "read_json") as mock_read_json, pytest.raises(
        CorruptSnapshotError
    ):
        read_ids(UNBALANCED_JSON_CASES[damage])
    mock_read_json.assert_not_called()


@pytest.mark.parametrize("damage", MALFORMED_JSON_CASES)
def test_rejects_malformed_file_with_balanced_brackets(read_ids, damage):
    with pytest.raises(CorruptSnapshotError):
        read_ids(MALFORMED_JSON_CASES[damage])
