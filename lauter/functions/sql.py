"""DuckDB SQL versions of the column rules, used by the reference queries in tests.

They are implemented independently and share no code with the Spark expressions.
"""

_SPECIAL_CHARS = "ß æ Æ œ Œ ø Ø ł Ł đ Đ ð Ð þ Þ ı ‘ ’ “ ” – —".split()
_ASCII_REPLACEMENTS = "ss ae AE oe OE o O l L d D d D th Th i '' '' \" \" - --".split()

IS_COMPLETE = (
    "(id IS NOT NULL AND name IS NOT NULL AND brewery_type IS NOT NULL"
    " AND state IS NOT NULL AND country IS NOT NULL)"
)
IS_CLOSED = "contains(lower(brewery_type), 'closed')"
HAS_VALID_COORDINATES = (
    "coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"
    " AND NOT (latitude = 0 AND longitude = 0), false)"
)
CLEAN_TYPE = "lower(trim(brewery_type, ' '))"


def fold_to_ascii(expr: str) -> str:
    """Return SQL that converts accented Latin letters and typographic punctuation to ASCII."""
    is_latin = "unicode(c) BETWEEN 192 AND 591 OR unicode(c) BETWEEN 7680 AND 7935"
    folded_chars = (
        f"[CASE WHEN {is_latin} THEN strip_accents(c) WHEN unicode(c) = 160 THEN ' '"
        f" WHEN unicode(c) BETWEEN 768 AND 879 THEN '' ELSE c END"
        f" FOR c IN string_split({expr}, '')]"
    )
    result = f"array_to_string({folded_chars}, '')"
    for char, replacement in zip(_SPECIAL_CHARS, _ASCII_REPLACEMENTS, strict=True):
        result = f"replace({result}, '{char}', '{replacement}')"
    return result


def normalize_place(expr: str) -> str:
    """Return SQL that accent-folds, trims and lowercases a place name."""
    return f"lower(trim({fold_to_ascii(expr)}, ' '))"


def place_key(expr: str) -> str:
    """Return SQL that normalizes a place name into a grouping key, or null if it is blank."""
    return f"nullif({normalize_place(expr)}, '')"


def distance_km(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> str:
    """Return SQL for the great-circle distance in km between two points."""
    return (
        f"(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)"
        f" + cos(radians({latitude_a})) * cos(radians({latitude_b}))"
        f" * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2)))))"
    )


SILVER_COLUMNS = f"""
    id,
    trim({fold_to_ascii("name")}, ' ') AS name,
    {CLEAN_TYPE} AS brewery_type,
    CAST(NOT {IS_CLOSED} AS VARCHAR) AS active_status,
    concat_ws(', ', address_1, address_2, address_3) AS address,
    {normalize_place("city")} AS city,
    {place_key("state")} AS state,
    postal_code,
    {place_key("country")} AS country,
    TRY_CAST(latitude AS DOUBLE) AS latitude,
    TRY_CAST(longitude AS DOUBLE) AS longitude
"""
