"""Domain validation of brewery types, places, postal codes and coordinates in the silver layer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    col,
    collect_set,
    count_if,
    exists,
    explode,
    flatten,
    struct,
    trim,
    when,
)

from lauter.functions.columns import ColumnOrName, all_of
from lauter.functions.geo import box_contains, has_valid_coordinates
from lauter.functions.text import shape_of
from lauter.operators.cleaning import drop_nulls
from lauter.operators.joins import join_groups
from lauter.schemas import BREWERY_TYPES, COORDINATE_FIELDS, STATE_KEY
from lauter.sources.tables import write_and_read_table, write_table

BOUNDING_BOX_COLUMNS = (
    "min_latitude",
    "max_latitude",
    "min_longitude",
    "max_longitude",
)


def with_known_areas(silver: DataFrame, places: DataFrame) -> DataFrame:
    """Add the postal ``masks`` and the bounding ``boxes`` of each row's state; null if unknown.

    Each state's few areas are aggregated into one row first, so the join does not duplicate rows.
    """
    has_box = all_of(col(bound).isNotNull() for bound in BOUNDING_BOX_COLUMNS)
    state_lookup = (
        drop_nulls(places, STATE_KEY)
        .groupBy(*STATE_KEY)
        .agg(
            array_compact(flatten(collect_set("postal_masks"))).alias("masks"),
            collect_set(when(has_box, struct(*BOUNDING_BOX_COLUMNS))).alias("boxes"),
        )
    )
    return join_groups(silver, state_lookup, STATE_KEY, "left")


def is_in_state(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether any of the row's bounding ``boxes`` contains the point."""
    return exists("boxes", lambda box: box_contains(box, latitude, longitude))


def _violation_conditions() -> dict[str, Column]:
    """Map each rule name to its violation condition on the output of ``with_known_areas``."""
    masks, boxes = col("masks"), col("boxes")
    has_coordinate = col("latitude").isNotNull() | col("longitude").isNotNull()
    matches_postal_mask = array_contains(masks, shape_of("postal_code"))
    return {
        "blank_name": trim("name") == "",
        "unknown_type": ~col("brewery_type").isin(*BREWERY_TYPES),
        "unknown_place": boxes.isNull(),
        "postal_format": (array_size(masks) > 0) & ~matches_postal_mask,
        "bad_coordinates": has_coordinate & ~has_valid_coordinates(),
        "outside_state": has_valid_coordinates()
        & (array_size(boxes) > 0)
        & ~is_in_state(*COORDINATE_FIELDS),
    }


def find_violations(silver: DataFrame, places: DataFrame) -> DataFrame:
    """Return one row per brewery ``id`` and violated ``rule``."""
    violated_rules = array(
        *(when(condition, rule) for rule, condition in _violation_conditions().items())
    )
    return (
        with_known_areas(silver, places)
        .select("id", explode(violated_rules).alias("rule"))
        .filter(col("rule").isNotNull())
    )


def count_violations(violations: DataFrame) -> DataFrame:
    """Count the ``violations`` per rule, including rules with none."""
    counts = [
        count_if(col("rule") == rule).alias(rule) for rule in _violation_conditions()
    ]
    return violations.agg(*counts).unpivot([], None, "rule", "violations")


def validate_silver(silver: DataFrame, places: DataFrame, path: str) -> DataFrame:
    """Write the ``violations`` and ``rule_counts`` tables under ``path``; return the violations."""
    violations = write_and_read_table(
        find_violations(silver, places), f"{path}/violations"
    )
    write_table(count_violations(violations), f"{path}/rule_counts")
    return violations
