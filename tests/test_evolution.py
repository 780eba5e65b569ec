"""Tests for schema evolution in the typed table."""

import json

from pyspark.sql.functions import to_json

from lauter.plans.evolution import EvolvingTable
from lauter.schemas import RESPONSE_SCHEMA
from lauter.sources.tables import local_table
from lauter.sources.versioned import VersionedTable
from tests.support import response, stopping, values


def create_response_log(spark, *bodies):
    rows = [response(n, n, 1, body) for n, body in enumerate(bodies, start=1)]
    return local_table(spark, rows, RESPONSE_SCHEMA)


def test_adds_new_fields_as_typed_columns_without_rewriting_files(spark, tmp_path):
    table = EvolvingTable(spark, str(tmp_path))
    responses_df = create_response_log(
        spark,
        '[{"id": "a", "latitude": 1.50, "later": null, "owner": {"id": 1}}]',
        '[{"id": "b", "later": 0, "later": true, "owner": {"name": "N", "id": null}}]',
    )
    with stopping(VersionedTable, "commit", after_calls=1):
        table.append_crawls(responses_df)
    initial_files = set(table.read().inputFiles())
    for _ in range(2):
        table.append_crawls(responses_df)
    assert initial_files < set(table.read().inputFiles())
    assert values(table.read(), "id", "latitude", "later", "owner") == [
        ("a", "1.50", None, {"id": 1, "name": None}),
        ("b", None, True, {"id": None, "name": "N"}),
    ]
    assert [
        (added.column.simpleString(), added.first_crawl)
        for added in table.added_columns()
    ] == [
        ("owner:struct<id:bigint,name:string>", 1),
        ("later:boolean", 2),
    ]


def test_preserves_values_despite_type_conflicts_and_name_collisions(spark, tmp_path):
    crawls = [
        [
            {
                "x": True,
                "X": [1, "a"],
                "ID": 2**62 + 1,
                "a.b": {"k": 1, "K": 2},
                "position": {},
            }
        ],
        [
            {"x": "true", "ID": 0.5, "a.b": {"odd name": []}},
            {"x": {"n": 10**25}, "": 1},
        ],
    ]
    table = EvolvingTable(spark, str(tmp_path))
    table.append_crawls(create_response_log(spark, *crawls))
    fields = sorted({added.field for added in table.added_columns()})
    json_cols = (to_json(table.sent(field)) for field in fields)
    json_df = table.read().orderBy("crawl_id", "position").select(*json_cols)
    actual = [
        {k: json.loads(v) for k, v in zip(fields, row) if v}
        for row in json_df.collect()
    ]
    assert actual == [*crawls[0], *crawls[1]]
