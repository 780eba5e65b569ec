"""Infer column types for JSON values. Conflicting types fall back to a lossless variant."""

import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    DoubleType,
    NullType,
    StructField,
    StructType,
    VariantType,
)

_DOUBLE_PRECISION_DIGITS = 15
_MAX_NESTING_DEPTH = 32


def infer_column_type(schemas: Iterable[str]) -> DataType:
    """Infer a Parquet-compatible type that covers all the given ``schema_of_variant`` results."""
    return _to_parquet_type(
        reduce(_merge_types, map(_parse_variant_schema, schemas), NullType())
    )


def widen_type(stored_type: DataType, schemas: Iterable[str]) -> DataType | None:
    """Add new nested fields from ``schemas`` to ``stored_type``; return None if incompatible."""
    merged_type = _to_parquet_type(
        reduce(_merge_types, map(_parse_variant_schema, schemas), stored_type)
    )
    return merged_type if _is_additive_change(stored_type, merged_type) else None


def _parse_variant_schema(shape: str) -> DataType:
    """Parse a variant schema, falling back to variant for quoted names or very deep nesting."""
    if "`" in shape or shape.count("<") > _MAX_NESTING_DEPTH:
        return VariantType()
    ddl = re.sub(r"(\w+):", r"`\1`:", shape.replace("OBJECT<", "STRUCT<"))
    return DataType.fromDDL(f"value {ddl}")["value"].dataType


def _get_field_types(struct_type: StructType) -> dict[str, DataType]:
    return {field.name: field.dataType for field in struct_type}


def _build_struct_type(fields: dict[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


def _merge_types(a: DataType, b: DataType) -> DataType:
    match a, b:
        case (NullType(), other) | (other, NullType()):
            return other
        case ArrayType(), ArrayType():
            return ArrayType(_merge_types(a.elementType, b.elementType))
        case StructType(), StructType():
            existing_fields = _get_field_types(a)
            merged_fields = {
                name: _merge_types(existing_fields.get(name, NullType()), dtype)
                for name, dtype in _get_field_types(b).items()
            }
            return _build_struct_type(existing_fields | merged_fields)
    return (
        _to_parquet_type(a)
        if _to_parquet_type(a) == _to_parquet_type(b)
        else VariantType()
    )


def _to_parquet_type(dtype: DataType) -> DataType:
    match dtype:
        case ArrayType():
            return ArrayType(_to_parquet_type(dtype.elementType))
        case StructType() if (
            0 < len({name.lower() for name in dtype.names}) == len(dtype)
        ):
            return _build_struct_type(
                {
                    name: _to_parquet_type(field_type)
                    for name, field_type in _get_field_types(dtype).items()
                }
            )
        case DecimalType() if dtype.precision <= _DOUBLE_PRECISION_DIGITS:
            return DoubleType()
        case StructType() | DecimalType() | NullType():
            return VariantType()
    return dtype


def _is_additive_change(old: DataType, new: DataType) -> bool:
    match old, new:
        case ArrayType(), ArrayType():
            return _is_additive_change(old.elementType, new.elementType)
        case StructType(), StructType():
            return all(
                _is_additive_change(field.dataType, new[field.name].dataType)
                for field in old
            )
    return old == new
