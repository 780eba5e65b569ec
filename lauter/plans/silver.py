"""The silver job: turn a raw snapshot into a deduplicated, normalised and typed table."""

import logging
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    lit,
    lower,
    octet_length,
    regexp_replace,
    trim,
    when,
)
from pyspark.sql.types import StructType

from lauter.errors import (
    CorruptSnapshotError,
    EmptySnapshotError,
    PartitionValueTooLongError,
)
from lauter.functions.text import empty_to_null, fold_accents, is_ascii
from lauter.functions.transliteration import Transliterator
from lauter.operators.cleaning import (
    conform,
    flag_unless_contains,
    merge_columns,
    normalize,
    parse_numbers,
    drop_nulls,
)
from lauter.operators.dedup import first_per_key
from lauter.operators.summaries import RowCounter
from lauter.schemas import (
    ADDRESS_FIELDS,
    CITY_KEY,
    CLOSED,
    COORDINATE_FIELDS,
    REQUIRED_FIELDS,
    SILVER_SCHEMA,
    STATE_KEY,
)
from lauter.sources.bronze import Bronze, Snapshot, naming_damage
from lauter.sources.published import PublishedTable
from lauter.sources.scratch import materialize
from lauter.sources.versioned import Version

log = logging.getLogger(__name__)

FOLDED_FIELDS = ("name", *CITY_KEY)

# Directory creation error messages, and the directory name length limit on most file systems.
_MKDIR_ERROR_PATTERN = re.compile("Mkdirs failed|name too long|PathComponentTooLong")
_MAX_FOLDER_NAME_BYTES = 255


class SilverTable(PublishedTable):
    """The silver table: Parquet partitioned by country and then by state.

    With ``transliterate``, names and locations in any script, not just Latin, are converted to
    ASCII. The setting is persisted in commit metadata and applies to all later jobs.
    """

    def __init__(
        self, spark: SparkSession, path: str, transliterate: bool = False
    ) -> None:
        super().__init__(spark, path, SILVER_SCHEMA, STATE_KEY)
        self._asked_to_transliterate = transliterate

    @property
    def transliterate(self) -> bool:
        """Whether subsequent writes are transliterated to ASCII."""
        return self._asked_to_transliterate or self.note("transliterated", False)

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        super().replace(
            transliterate_to_ascii(rows) if self.transliterate else rows, **metadata
        )

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        super().append(
            transliterate_to_ascii(rows) if self.transliterate else rows, **metadata
        )

    def settle(self) -> None:
        """Extend the base method to transliterate existing rows if the option is newly enabled."""
        super().settle()
        current = self.current()
        if current.number and self.transliterate and not self.note("transliterated"):
            self.replace(self.read(), **current.notes)

    def stage(self, rows: DataFrame) -> Version:
        try:
            return super().stage(rows)
        except (PySparkException, Py4JJavaError) as error:
            invalid_row = (
                _MKDIR_ERROR_PATTERN.search(str(error))
                and _find_overlong_partition_values(rows).first()
            )
            if not invalid_row:
                raise
            raise PartitionValueTooLongError(
                f"brewery {invalid_row.id!r} has a country or state that is too long for a folder name"
                f" on this file system: {invalid_row.country!r}, {invalid_row.state!r}"
            ) from error

    def commit(self, staged_version: Version, **metadata: Any) -> None:
        super().commit(
            staged_version, **metadata | {"transliterated": self.transliterate}
        )


@dataclass(frozen=True)
class SilverReport:
    """The source snapshot and the input and output row counts of a silver run."""

    snapshot: Snapshot
    rows_read: int
    rows_kept: int


def normalize_records(records_df: DataFrame) -> DataFrame:
    """Apply silver's text, address, coordinate and flag rules to raw records without filtering.

    Names keep their case for display. Locations become lower-case ASCII, because they are grouping
    keys and partition values. Brewery types keep their accents.
    """
    text_transforms = {
        "name": (fold_accents, trim),
        "brewery_type": (trim, lower),
        **dict.fromkeys(CITY_KEY, (fold_accents, trim, lower)),
    }
    return (
        records_df.transform(normalize, text_transforms)
        .transform(merge_columns, ADDRESS_FIELDS, "address")
        .transform(parse_numbers, COORDINATE_FIELDS)
        .transform(flag_unless_contains, "brewery_type", CLOSED, "active_status")
        .withColumn("active_status", col("active_status").cast("string"))
    )


def nullify_empty_partition_values(rows: DataFrame) -> DataFrame:
    """Replace an empty country or state with null, matching how Spark reads partition values."""
    return normalize(rows, dict.fromkeys(STATE_KEY, (empty_to_null,)))


def to_silver(records_df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Normalise pre-filtered raw records to the silver schema, followed by ``extra_columns``."""
    schema = StructType(
        [*SILVER_SCHEMA, *(records_df.schema[column] for column in extra_columns)]
    )
    return conform(
        nullify_empty_partition_values(normalize_records(records_df)), schema
    )


def clean_snapshot(records_df: DataFrame, transliterate: bool = False) -> DataFrame:
    """Deduplicate, validate and normalise one snapshot's records into silver rows.

    Deduplication keeps the first record per id. That record is dropped if it lacks a required
    field, even when a later duplicate is complete. The quarantine job reports these breweries.
    """
    deduped_df = first_per_key(drop_nulls(records_df, ["id"]), ["id"], ["seq"])
    cleaned_df = to_silver(drop_nulls(deduped_df, REQUIRED_FIELDS))
    return (
        transliterate_to_ascii(materialize(cleaned_df)) if transliterate else cleaned_df
    )


def transliterate_to_ascii(rows: DataFrame) -> DataFrame:
    """Transliterate silver's name and location columns, leaving ASCII values unchanged."""
    to_ascii = Transliterator.for_table(rows, FOLDED_FIELDS)

    def transliterate_field(field: str) -> Column:
        trimmed = trim(to_ascii(field))
        cleaned = lower(trimmed) if field in CITY_KEY else trimmed
        return when(is_ascii(field), col(field)).otherwise(cleaned)

    return nullify_empty_partition_values(
        rows.withColumns({field: transliterate_field(field) for field in FOLDED_FIELDS})
    )


@contextmanager
def reading_whole(bronze: Bronze, snapshot: Snapshot) -> Iterator[RowCounter]:
    """Yield a snapshot's records in a ``RowCounter``, and verify on exit that all were read.

    The caller must run an action on the records inside the block, and publish only after it exits.
    """
    with naming_damage([snapshot]):
        records_df = bronze.records([snapshot])
        if not snapshot.records and records_df.isEmpty():
            raise EmptySnapshotError(f"{snapshot.object_key} has no records")
        counter = RowCounter(records_df)
        yield counter
    if snapshot.records and counter.total() < snapshot.records:
        raise CorruptSnapshotError(
            f"{snapshot.object_key} holds {counter.total()} of its {snapshot.records} records"
        )


def run_silver(
    bronze: Bronze, silver: SilverTable, snapshot: Snapshot | None = None
) -> SilverReport:
    """Overwrite silver with a cleaned snapshot, by default the latest.

    If the snapshot is missing, empty or corrupt, the job fails and leaves the table unchanged.
    """
    snapshot = snapshot or bronze.latest()
    with reading_whole(bronze, snapshot) as input_counter:
        output_counter = RowCounter(
            clean_snapshot(input_counter.rows, silver.transliterate)
        )
        staged_version = silver.stage(output_counter.rows)
    report = SilverReport(snapshot, input_counter.total(), output_counter.total())
    silver.commit(staged_version, snapshot=snapshot.stamp)
    log.info(
        "silver: read %d rows of %s and kept %d",
        report.rows_read,
        snapshot.object_key,
        report.rows_kept,
    )
    return report


def _find_overlong_partition_values(rows: DataFrame) -> DataFrame:
    """Return rows whose partition directory name may exceed the length limit, longest first.

    Spark escapes some punctuation and control characters in directory names as three bytes.
    """
    dir_names = (
        concat(
            lit(f"{column}="), regexp_replace(column, r"[\p{Punct}\p{Cntrl}]", "%XX")
        )
        for column in STATE_KEY
    )
    max_length = greatest(*map(octet_length, dir_names))
    return rows.filter(max_length > _MAX_FOLDER_NAME_BYTES).orderBy(max_length.desc())
