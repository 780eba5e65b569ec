"""Field names, allowed values and table schemas for the bronze, silver and gold layers."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


# The fields of a brewery record, in source order.
RECORD_FIELDS = (
    "id",
    "name",
    "brewery_type",
    "address_1",
    "address_2",
    "address_3",
    "city",
    "state_province",
    "postal_code",
    "country",
    "longitude",
    "latitude",
    "phone",
    "website_url",
    "state",
)
VALUE_FIELDS = tuple(sorted(set(RECORD_FIELDS) - {"id"}))
REQUIRED_FIELDS = ("id", "name", "brewery_type", "state", "country")
ADDRESS_FIELDS = ("address_1", "address_2", "address_3")
UNUSED_FIELDS = ("state_province", "phone", "website_url")

STATE_KEY = ("country", "state")
CITY_KEY = ("country", "state", "city")
COORDINATE_FIELDS = ("latitude", "longitude")

# The brewery types documented by the source.
OPERATING_TYPES = (
    "micro",
    "nano",
    "regional",
    "brewpub",
    "large",
    "planning",
    "bar",
    "contract",
    "proprietor",
    "taproom",
)
CLOSED = "closed"
BREWERY_TYPES = (*OPERATING_TYPES, CLOSED)

# All raw fields are strings, so both quoted and unquoted numbers are preserved as written.
RAW_SCHEMA = build_schema(**dict.fromkeys(RECORD_FIELDS, STRING))

RESPONSE_SCHEMA = build_schema(
    response_id=BIGINT,
    crawl_id=BIGINT,
    page=BIGINT,
    fetched_at=TIMESTAMP,
    status=INT,
    elapsed_ms=INT,
    body=STRING,
)

OBJECT_SCHEMA = build_schema(object_key=STRING, last_modified=TIMESTAMP)

RECORD_SCHEMA = build_schema(build_schema(seq=BIGINT, object_key=STRING), RAW_SCHEMA)

SILVER_SCHEMA = build_schema(
    id=STRING,
    name=STRING,
    brewery_type=STRING,
    active_status=STRING,
    address=STRING,
    city=STRING,
    state=STRING,
    postal_code=STRING,
    country=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
)

PLACE_SCHEMA = build_schema(
    place_id=BIGINT,
    country=STRING,
    state=STRING,
    min_latitude=DOUBLE,
    max_latitude=DOUBLE,
    min_longitude=DOUBLE,
    max_longitude=DOUBLE,
    postal_masks=ArrayType(STRING),
)

VERDICT_SCHEMA = build_schema(
    review_id=BIGINT,
    id_a=STRING,
    id_b=STRING,
    same_brewery=BOOLEAN,
    reviewed_at=TIMESTAMP,
)

DOCUMENT_SCHEMA = build_schema(doc_id=BIGINT, text=STRING)
