"""Helpers for building test data and comparing results."""

import itertools
import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lauter.schemas import (
    OBJECT_SCHEMA,
    RECORD_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    build_schema,
)
from lauter.sources.bronze import BronzeTables
from lauter.sources.catalog import TABLES
from lauter.sources.tables import local_table

START_TIME = datetime(2025, 1, 1, 3, tzinfo=UTC)


def record(brewery_id: str | None, **fields) -> dict:
    """Build a complete raw record, with ``fields`` overriding the defaults."""
    defaults = {
        "name": "Kiln",
        "brewery_type": "micro",
        "state": "North",
        "country": "Vale",
    }
    return {"id": brewery_id, **defaults, **fields}


def brewery(brewery_id: str, **columns) -> dict:
    """Build an active, valid silver row, with ``columns`` overriding the defaults."""
    defaults = {
        "name": "Kiln",
        "brewery_type": "micro",
        "active_status": "true",
        "address": "",
        "city": "ford",
        "state": "north",
        "country": "vale",
    }
    return {"id": brewery_id, **defaults, **columns}


def response(response_id: int, crawl_id: int, page: int, body, **columns) -> dict:
    """Build a response log row, one second after the previous id. JSON-encode a list ``body``."""
    return {
        "response_id": response_id,
        "crawl_id": crawl_id,
        "page": page,
        "fetched_at": START_TIME + timedelta(seconds=response_id),
        "status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **columns,
    }


def make_snapshot_rows(
    records_by_day: Mapping[int, list[dict]],
) -> tuple[list[dict], list[dict]]:
    """Build the object listing and records for snapshots named ``breweries_<day>``."""
    listing = [
        {
            "object_key": f"breweries_{day}",
            "last_modified": START_TIME + timedelta(days=day),
        }
        for day in records_by_day
    ]
    records = [
        {"seq": day * 100_000 + index, "object_key": f"breweries_{day}", **fields}
        for day in records_by_day
        for index, fields in enumerate(records_by_day[day])
    ]
    return listing, records


def create_bronze_tables(
    spark: SparkSession, records_by_day: Mapping[int, list[dict]]
) -> BronzeTables:
    """Create bronze tables with one snapshot per entry in ``records_by_day``."""
    listing, records = make_snapshot_rows(records_by_day)
    return BronzeTables(
        local_table(spark, listing, OBJECT_SCHEMA),
        local_table(spark, records, RECORD_SCHEMA),
    )


def create_silver_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the silver schema."""
    return local_table(spark, rows, SILVER_SCHEMA)


def apply_column_function(
    spark: SparkSession, column_fn: Callable, texts: Iterable[str | None]
) -> list:
    """Apply a column function to ``texts`` and return the results in input order."""
    df = local_table(
        spark, ({"text": text} for text in texts), build_schema(text=STRING)
    )
    return [row[0] for row in df.select(column_fn("text")).collect()]


def list_parquet_files(directory: str | Path) -> set[Path]:
    """Recursively list the Parquet files in a local directory."""
    return set(Path(directory).rglob("*.parquet"))


def append_rows(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append ``rows`` to a table in ``data_dir`` as a single Parquet file."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(arrow_table, table_dir / ".unfinished")
    (table_dir / ".unfinished").rename(table_dir / f"{file_index:04d}.parquet")


def run_sql(data_dir: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    return _to_sorted_tuples(df.select(*(columns or df.columns)).toArrow())


def assert_tables_equal(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    left = actual.toArrow()
    right = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert left.column_names == right.column_names
    assert [dtype.id for dtype in left.schema.types] == [
        dtype.id for dtype in right.schema.types
    ]
    assert left.num_rows == right.num_rows
    for actual_row, expected_row in zip(
        _to_sorted_tuples(left), _to_sorted_tuples(right)
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def find_connected_components(edges: Iterable[tuple]) -> list[set]:
    """Return the connected components of an undirected graph as sets of nodes."""
    components: dict = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measure_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return its total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_bytes(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan())


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL configuration inside a ``with`` block."""
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping(owner: type, method: str, after_calls: int = 0) -> Iterator[None]:
    """Simulate a crash in ``method`` after ``after_calls`` calls and expect the block to abort."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def interrupt_or_call(*args, **kwargs):
        if next(call_counter) == after_calls:
            raise KeyboardInterrupt
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, interrupt_or_call), pytest.raises(
        KeyboardInterrupt
    ):
        yield


def _to_sorted_tuples(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
