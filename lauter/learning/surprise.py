"""Anomaly scoring of raw records based on value frequency, without any validation rules.

Each feature of a record, such as its phone number format, is compared with the same feature of
all records in the same context, such as the same country. Its surprisal is measured in bits above
the context's average, so naturally high-cardinality features do not dominate.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    floor,
    get,
    isnull,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    rint,
    sort_array,
    struct,
    xxhash64,
)

from lauter.functions.listings import clean_place
from lauter.functions.numbers import parse_number
from lauter.functions.text import shape_of
from lauter.operators.joins import join_groups
from lauter.operators.ranking import top_k
from lauter.schemas import ADDRESS_FIELDS, CITY_KEY, COORDINATE_FIELDS
from lauter.sources.scratch import checkpoint, materialize

_AREA_DEGREES = 10
_CONTEXT_VALUE_KEY = ["context", "value"]
_MAX_COMMON_VALUES = 100_000

# A value must be at least four times rarer than its context's baseline to add to the score.
_MIN_SURPRISAL_BITS = 2


def surprise_scores(records: DataFrame) -> DataFrame:
    """Return each record's anomaly ``score`` in bits and its most anomalous feature.

    ``oddest_trait`` names that feature and ``oddest_bits`` holds its surprisal. A record with no
    rare values scores 0 and has a null ``oddest_trait``.
    """
    features = _build_features()
    hashed_df = materialize(_hash_features(records, features))
    observations_df = hashed_df.select(
        "seq", posexplode("traits").alias("trait", "seen")
    ).select("seq", "trait", "seen.*")
    surprisal_df = materialize(_compute_surprisal(observations_df))
    is_rare = col("bits") >= _MIN_SURPRISAL_BITS
    # A few common values cover nearly all observations. Drop those rows before the shuffle join.
    common_values_df = top_k(
        surprisal_df.filter(~is_rare), [desc("count")], _MAX_COMMON_VALUES
    ).select(*_CONTEXT_VALUE_KEY)
    top_feature = F.max(struct("bits", "trait"))
    anomalies_df = (
        observations_df.join(
            broadcast(common_values_df), _CONTEXT_VALUE_KEY, "left_anti"
        )
        .join(surprisal_df.filter(is_rare), _CONTEXT_VALUE_KEY)
        .groupBy("seq")
        .agg(
            F.round(F.sum("bits"), 3).alias("score"),
            get(lit(list(features)), top_feature["trait"]).alias("oddest_trait"),
            top_feature["bits"].alias("oddest_bits"),
        )
    )
    scored_df = hashed_df.drop("traits").join(anomalies_df, "seq", "left")
    return scored_df.fillna(0, ["score", "oddest_bits"])


def _hash_features(
    records: DataFrame, features: dict[str, tuple[Column, Column]]
) -> DataFrame:
    """Hash each feature's ``context`` and ``value`` into a ``traits`` array per record."""
    hashes = (
        struct(
            xxhash64(lit(name), context).alias("context"),
            xxhash64(value).alias("value"),
        )
        for name, (value, context) in features.items()
    )
    cleaned_df = records.withColumns(
        {f"clean_{field}": clean_place(field) for field in CITY_KEY}
    )
    return cleaned_df.select("seq", "object_key", "id", array(*hashes).alias("traits"))


def _compute_surprisal(observations_df: DataFrame) -> DataFrame:
    """Compute each value's ``count`` per context and its surprisal in ``bits`` above average."""
    counts_df = checkpoint(observations_df.groupBy(*_CONTEXT_VALUE_KEY).count())
    mean_log_count = F.sum(col("count") * log2("count")) / F.sum("count")
    baselines_df = counts_df.groupBy("context").agg(mean_log_count.alias("usual"))
    bits = F.round(col("usual") - log2("count"), 3)
    return join_groups(counts_df, baselines_df, ["context"]).select(
        *counts_df.columns, bits.alias("bits")
    )


def _build_features() -> dict[str, tuple[Column, Column]]:
    """Map each feature name to its value and the context within which values are compared."""
    global_context = lit("")
    country, state, city = (col(f"clean_{field}") for field in CITY_KEY)
    grid_cell = (rint(parse_number(axis) / _AREA_DEGREES) for axis in COORDINATE_FIELDS)
    return {
        "id_format": (regexp_replace("id", "[0-9a-f]+", "0"), global_context),
        "type_spelling": (col("brewery_type"), global_context),
        "name_length": (_length_bucket("name"), global_context),
        "name_symbols": (_extract_symbols("name"), global_context),
        "name_spacing": (_whitespace_flags("name"), global_context),
        "address_length": (
            _length_bucket(concat_ws("", *ADDRESS_FIELDS)),
            global_context,
        ),
        "country_spelling": (col("country"), country),
        "state_spelling": (col("state"), state),
        "city_spelling": (col("city"), city),
        "missing_places": (array(*map(isnull, (country, state, city))), global_context),
        "country_of_state": (country, state),
        "state_province": (
            clean_place("state_province").eqNullSafe(state),
            global_context,
        ),
        "postal_format": (shape_of("postal_code"), country),
        "phone_format": (shape_of("phone"), country),
        "website_symbols": (_extract_symbols("website_url"), global_context),
        "coordinate_format": (
            array(*map(_number_format, COORDINATE_FIELDS)),
            global_context,
        ),
        "position_in_state": (array(*grid_cell), array(country, state)),
    }


def _length_bucket(text: Column | str) -> Column:
    """Bucket a string's length on a log2 scale."""
    return floor(log2(length(text) + 1))


def _extract_symbols(text: str) -> Column:
    """Extract the distinct characters other than Latin letters, digits, underscores and spaces."""
    # Exclude ASCII word characters first, because Unicode script lookups are slow.
    symbols = regexp_extract_all(text, lit(r"[^\w ](?<![\p{IsLatin}\p{M}])"), 0)
    return sort_array(array_distinct(symbols))


def _whitespace_flags(text: str) -> Column:
    """Flag leading, trailing and consecutive spaces in a string."""
    value = col(text)
    return array(value.startswith(" "), value.endswith(" "), value.contains("  "))


def _number_format(text: str) -> Column:
    """Return a number's format mask, ignoring its minus sign: ``-12,5`` becomes ``9,9``."""
    return coalesce(regexp_replace(text, r"-?[0-9]+", "9"), lit("none"))
