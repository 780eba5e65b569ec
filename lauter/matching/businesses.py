"""Group listings into businesses by shared phone numbers or websites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    rtrim,
    trim,
    when,
)

from lauter.functions.listings import is_active
from lauter.operators.components import connected_components, build_edges_by_key
from lauter.operators.joins import join_groups
from lauter.schemas import STATE_KEY
from lauter.sources.scratch import checkpoint, materialize

_MIN_PHONE_DIGITS = 7


def phone_contact(phone: str) -> Column:
    """Normalize a phone number to digits; null if too short or a placeholder such as 0000000."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return when(
        (length(digits) >= _MIN_PHONE_DIGITS) & ~digits.rlike(r"^(\d)\1*+$"), digits
    )


def web_contact(url: str) -> Column:
    """Lowercase a URL and strip scheme, ``www.`` and trailing slashes; null if no dot remains."""
    normalized_url = regexp_replace(lower(trim(url)), r"\A(?:https?://)?(?:www\.)?", "")
    return when(normalized_url.contains("."), rtrim(normalized_url, lit("/")))


def linked_groups(records: DataFrame) -> DataFrame:
    """Group ids transitively by shared contacts; return each with its group's min id and size."""
    raw_contacts = (
        records.filter(col("id") != "").select("id", "phone", "website_url").distinct()
    )
    # Normalized URLs always contain a dot and phone numbers never do, so they cannot collide.
    contact = explode(array(phone_contact("phone"), web_contact("website_url")))
    contacts = materialize(raw_contacts.select("id", contact.alias("contact")))
    edges = build_edges_by_key(
        contacts.filter(col("contact").isNotNull()), "id", ["contact"]
    )
    members = checkpoint(connected_components(edges).toDF("id", "component"))
    groups = members.groupBy("component").agg(
        F.min("id").alias("first"), count("*").alias("size")
    )
    group_assignments = join_groups(members, groups, ["component"])
    return (
        contacts.select("id")
        .distinct()
        .join(group_assignments, "id", "left")
        .select(
            "id",
            coalesce("first", "id").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def concentration_by_state(silver: DataFrame, groups: DataFrame) -> DataFrame:
    """Compute per-state market concentration of active breweries, using ``linked_groups`` output.

    ``concentration`` is the Herfindahl index (sum of squared market shares): 1 for a monopoly and
    near 0 for many small owners. A brewery without a group counts as a separate business.
    """
    brewery_count = col("owned")
    return (
        silver.filter(is_active())
        .join(groups, "id", "left")
        .groupBy(coalesce("group_id", "id"), *STATE_KEY)
        .agg(count("*").alias("owned"))
        .groupBy(*STATE_KEY)
        .agg(
            F.sum(brewery_count).alias("active"),
            count("*").alias("businesses"),
            (F.max(brewery_count) / F.sum(brewery_count)).alias("largest_share"),
            (F.sum(brewery_count**2) / F.sum(brewery_count) ** 2).alias(
                "concentration"
            ),
        )
    )
