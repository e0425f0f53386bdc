"""Making any column usable as a grouping or de-duplication key.

Spark cannot group, compare or de-duplicate map and variant values.  A map is
compared as its entries sorted by key and a variant as its JSON text, also
inside structs and arrays; other types are used as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def needs_encoding(data_type: DataType) -> bool:
    if isinstance(data_type, (MapType, VariantType)):
        return True
    if isinstance(data_type, ArrayType):
        return needs_encoding(data_type.elementType)
    if isinstance(data_type, StructType):
        return any(needs_encoding(f.dataType) for f in data_type.fields)
    return False


def comparable(col: Column, data_type: DataType) -> Column:
    """``col`` in a form that can be grouped and compared, equal exactly when the values are."""
    if not needs_encoding(data_type):
        return col
    if isinstance(data_type, VariantType):
        return F.to_json(col)
    if isinstance(data_type, MapType):
        entries = F.array_sort(F.map_entries(col))
        return F.transform(entries, lambda e: F.struct(
            comparable(e["key"], data_type.keyType).alias("key"),
            comparable(e["value"], data_type.valueType).alias("value"),
        ))
    if isinstance(data_type, ArrayType):
        return F.transform(col, lambda x: comparable(x, data_type.elementType))
    return F.struct(*[comparable(col[f.name], f.dataType).alias(f.name) for f in data_type.fields])


def comparable_columns(schema: StructType) -> list[Column]:
    """Every column of a schema in comparable form, under its own name."""
    return [comparable(F.col(f"`{f.name}`"), f.dataType).alias(f.name) for f in schema.fields]


def distinct_rows(df) -> "DataFrame":
    """``df.distinct()`` that also works when some columns are maps or variants."""
    if not any(needs_encoding(f.dataType) for f in df.schema.fields):
        return df.distinct()
    key = "_distinct_key"
    return df.withColumn(key, F.struct(*comparable_columns(df.schema))).dropDuplicates([key]).drop(key)
