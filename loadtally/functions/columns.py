"""Column expressions that support arbitrary column names and data types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import map_entries, sort_array, transform, xxhash64
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def named(name: str) -> Column:
    """Return a quoted column reference, so dots and backticks in ``name`` are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_fingerprint(schema: StructType) -> Column:
    """Return a 64-bit hash of the columns in ``schema`` that is sensitive to each value and its position.

    Spark's built-in hash skips nulls, so (null, 1) and (1, null) collide, and it does not support map types.
    """
    return xxhash64(
        *(_fingerprint(named(field.name), field.dataType) for field in schema)
    )


def _fingerprint(col: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType():
            hash_inputs = [
                _fingerprint(col[field.name], field.dataType) for field in data_type
            ]
        case ArrayType():
            hash_inputs = [
                transform(
                    col, lambda element: _fingerprint(element, data_type.elementType)
                )
            ]
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            hash_inputs = [
                sort_array(
                    transform(
                        map_entries(col), lambda entry: _fingerprint(entry, entry_type)
                    )
                )
            ]
        case _:
            hash_inputs = [col]
    return xxhash64(col.isNull(), *hash_inputs)
