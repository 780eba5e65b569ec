"""Field-level cleaning and validation rules, shared by silver and all bronze consumers."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, trim

from lauter.functions.columns import ColumnOrName, all_of
from lauter.functions.text import empty_to_null, fold_accents
from lauter.schemas import CLOSED, REQUIRED_FIELDS


def clean_type(brewery_type: ColumnOrName = "brewery_type") -> Column:
    """Normalize a brewery type for silver: trim and lowercase it, preserving accents."""
    return lower(trim(brewery_type))


def clean_place(place: ColumnOrName) -> Column:
    """Accent-fold, trim and lowercase a place name for use as a grouping key; null if empty."""
    return empty_to_null(lower(trim(fold_accents(place))))


def is_closed(brewery_type: ColumnOrName = "brewery_type") -> Column:
    """Return whether a raw or cleaned type contains ``closed`` (case-insensitive)."""
    return lower(brewery_type).contains(CLOSED)


def is_active() -> Column:
    """Return whether a silver row is flagged active. The predicate is pushed down to Parquet."""
    return col("active_status") == "true"


def is_complete() -> Column:
    """Return whether a raw record has every required field. Blank strings count as present."""
    return all_of(col(field).isNotNull() for field in REQUIRED_FIELDS)
