"""Split JSON pages while preserving their raw text.

``from_json`` re-serializes its input, so ``48.4310`` becomes ``48.431``. Bronze must preserve
exactly what the source sent. Spark's parser is therefore used only to validate a page, and the raw
text is then split at object and member boundaries.
"""

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_size,
    btrim,
    coalesce,
    concat,
    concat_ws,
    create_map,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    json_array_length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from lauter.functions.columns import ColumnOrName, as_column, let

_WHITESPACE_CHARS = " \t\r\n"
_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_OBJECT_BOUNDARY_PATTERN = rf"\}}{_WHITESPACE_PATTERN},{_WHITESPACE_PATTERN}\{{"
_UP_TO_COMMA_PATTERN = rf'(?:{_STRING_PATTERN}|[^",]++)++'
_BRACKET_OR_TEXT_PATTERN = rf'[\[\]{{}}]|(?:{_STRING_PATTERN}|[^"\[\]{{}}]++|".*+)++'
_FLAT_OBJECT_PATTERN = rf'\A\{{(?:{_STRING_PATTERN}|[^"\[{{]++)*+\z'
_FLAT_MEMBER_PATTERN = rf"({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}(?=(.))(?:{_STRING_PATTERN}|[^,}}]++)"
_MEMBER_PATTERN = (
    rf"(?s)\A({_STRING_PATTERN}){_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}((.).*)"
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark's parser ignores anything after the first value, so a sentinel page is appended and the
# input is complete only if the parser reaches it. The random name avoids source field collisions.
_SENTINEL_FIELD = f"end_{uuid4().hex}"

# Maps a value's first character to its JSON type; anything else is a number.
_JSON_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def count_objects(text: ColumnOrName) -> Column:
    """Return the length of a complete, strictly valid JSON array of objects; otherwise null."""
    with_sentinel = concat(lit("["), text, lit(f',[{{"{_SENTINEL_FIELD}":true}}]]'))

    def count_if_complete(pages: Column) -> Column:
        objects = get(pages, 0)
        sentinel = get(get(pages, 1), 0)
        return when(
            sentinel[_SENTINEL_FIELD] & forall(objects, isnotnull), array_size(objects)
        )

    parsed = from_json(
        with_sentinel,
        f"array<array<struct<{_SENTINEL_FIELD}: boolean>>>",
        STRICT_JSON_OPTIONS,
    )
    return let(parsed, count_if_complete)


def get_depth_deltas(line: ColumnOrName) -> Column:
    """Return each token's depth change: 1 for an opening bracket, -1 for a closing one, else 0.

    A run of other text, including brackets inside strings, is a single token. Valid JSON strings
    never span lines, so each line can be processed independently.
    """
    return transform(
        regexp_extract_all(line, lit(_BRACKET_OR_TEXT_PATTERN), 0),
        lambda token: when(token.isin("[", "{"), 1)
        .when(token.isin("]", "}"), -1)
        .otherwise(0),
    )


def split_objects(text: ColumnOrName) -> Column:
    """Split a valid JSON array of objects into the raw text of each element.

    The fast path splits on ``},{``, which appears at every element boundary, and is correct if the
    number of parts equals the array length. Otherwise the delimiter also occurs inside a value, so
    this falls back to the slower ``split_parts``, which tracks nesting depth.
    """
    array_body = btrim(text, lit(f"[]{_WHITESPACE_CHARS}"))

    def rebuild_if_count_matches(parts: Column) -> Column:
        object_bodies = F.slice(parts, 2, array_size(parts) - 2)
        objects = transform(
            object_bodies, lambda body: concat(lit("{"), body, lit("}"))
        )
        return when(array_size(parts) - 2 == json_array_length(text), objects)

    fast_path = let(
        split(concat(lit("},"), array_body, lit(",{")), _OBJECT_BOUNDARY_PATTERN),
        rebuild_if_count_matches,
    )
    return coalesce(fast_path, split_parts(text))


def split_parts(text: ColumnOrName) -> Column:
    """Split a valid JSON array or object into the raw text of its elements or members.

    Splits only on top-level commas, ignoring those inside strings or nested values.
    """

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        without_strings = regexp_replace(chunk, _STRING_PATTERN, "")
        open_count, close_count = (
            regexp_count(without_strings, lit(pattern))
            for pattern in (r"[\[{]", r"[\]}]")
        )
        depth_delta = when(
            chunk.rlike(r"[\[\]{}]"), open_count - close_count
        ).otherwise(0)
        offset = acc["at"] + octet_length(chunk) + 1

        def build_next_state(depth: Column) -> Column:
            split_offsets = when(
                depth == 0, concat(acc["cuts"], array(offset))
            ).otherwise(acc["cuts"])
            return struct(
                depth.alias("depth"), offset.alias("at"), split_offsets.alias("cuts")
            )

        return let(acc["depth"] + depth_delta, build_next_state)

    def split_body(body_bytes: Column) -> Column:
        chunks = regexp_extract_all(
            body_bytes.cast("string"), lit(_UP_TO_COMMA_PATTERN), 0
        )
        initial_state = expr("named_struct('depth', 0, 'at', 0, 'cuts', array(0))")

        def split_at_offsets(offsets: Column) -> Column:
            def extract_part(end: Column, index: Column) -> Column:
                raw_part = substring(
                    body_bytes, offsets[index] + 1, end - offsets[index] - 1
                )
                return _trim_whitespace(raw_part.cast("string"))

            return transform(F.slice(offsets, 2, array_size(offsets) - 1), extract_part)

        return let(
            aggregate(chunks, initial_state, scan_chunk)["cuts"], split_at_offsets
        )

    body = regexp_extract(_trim_whitespace(text), r"(?s).(.*).", 1)
    return let(_trim_whitespace(body).cast("binary"), split_body)


def extract_raw_members(json_object: ColumnOrName) -> Column:
    """Return the ``field`` and raw ``value`` of each member of a valid JSON object, in order."""

    def parse_member(member: Column) -> Column:
        name, value = (
            regexp_extract(member, _MEMBER_PATTERN, group) for group in (1, 2)
        )
        return struct(decode_json_value(name).alias("field"), value.alias("value"))

    return transform(split_parts(json_object), parse_member)


def decode_json_value(value: Column) -> Column:
    """Decode a raw JSON string, map ``null`` to null, and return any other value unchanged."""

    def decode(raw: Column) -> Column:
        decoded = from_json(concat(lit("["), raw, lit("]")), "array<string>")[0]
        return (
            when(~raw.startswith('"'), when(raw != "null", raw))
            .when(raw.contains("\\"), decoded)
            .otherwise(btrim(raw, lit('"')))
        )

    return let(value, decode)


def extract_field_values(text: ColumnOrName, field: str) -> Column:
    """Extract a field from each object in a valid JSON array, decoded as in ``decode_json_value``.

    The field name must be alphanumeric. Spark's parser gives the same result when the value is a
    string or null and the name is not escaped.
    """

    def extract_value(json_object: Column) -> Column:
        matches = F.filter(
            extract_raw_members(json_object), lambda member: member["field"] == field
        )
        return decode_json_value(try_element_at(matches, lit(-1))["value"])

    needs_raw_parsing = as_column(text).rlike(
        rf'"{field}"{_WHITESPACE_PATTERN}:{_WHITESPACE_PATTERN}[^"n]|\\u00[3-7]'
    )
    parsed = from_json(text, f"array<struct<{field}: string>>")[field]
    return when(
        needs_raw_parsing, transform(split_objects(text), extract_value)
    ).otherwise(parsed)


def to_json_line(json_object: ColumnOrName, **values: ColumnOrName) -> Column:
    """Build a JSON line from ``values`` (numbers or raw JSON) and a valid object as ``record``.

    Valid JSON has line breaks only between tokens, so they can safely be replaced with spaces.
    """
    record = as_column(json_object)
    for line_break in "\r\n":
        record = replace(record, lit(line_break), lit(" "))
    members = (
        concat(lit(f'"{name}":'), value)
        for name, value in {**values, "record": record}.items()
    )
    return concat(lit("{"), concat_ws(",", *members), lit("}"))


def outline_of(json_object: ColumnOrName) -> Column:
    """Return a valid JSON object's outline: each key followed by its value's first character.

    Records with the same layout share an outline, so they can be grouped and counted before
    applying the much more expensive ``extract_member_types``.
    """
    flat_outline = regexp_replace(json_object, _FLAT_MEMBER_PATTERN, "$1$2")
    members = transform(
        split_parts(json_object), lambda m: regexp_replace(m, _MEMBER_PATTERN, "$1$3")
    )
    is_flat = as_column(json_object).rlike(_FLAT_OBJECT_PATTERN)
    return when(is_flat, flat_outline).otherwise(array_join(members, ","))


def extract_member_types(outline: ColumnOrName) -> Column:
    """Return the name (``field``) and JSON type (``kind``) of each member in an outline.

    For duplicate keys, only the last occurrence is kept.
    """
    member_pattern = lit(f"({_STRING_PATTERN})(.)")
    quoted_names = array_join(regexp_extract_all(outline, member_pattern, 1), ",")
    names = from_json(concat(lit("["), quoted_names, lit("]")), "array<string>")
    type_map = create_map(
        *(lit(text) for pair in _JSON_TYPE_BY_FIRST_CHAR.items() for text in pair)
    )
    members = zip_with(
        names,
        regexp_extract_all(outline, member_pattern, 2),
        lambda name, first_char: struct(
            name.alias("field"),
            coalesce(try_element_at(type_map, first_char), lit("number")).alias("kind"),
        ),
    )
    return aggregate(
        members,
        array().cast("array<struct<field: string, kind: string>>"),
        lambda acc, member: array_append(
            F.filter(acc, lambda existing: existing["field"] != member["field"]), member
        ),
    )


def _trim_whitespace(text: ColumnOrName) -> Column:
    return btrim(text, lit(_WHITESPACE_CHARS))
