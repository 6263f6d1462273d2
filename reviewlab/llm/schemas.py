"""Schemas of Arrow functions that add columns to their input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType


def schema_with(df: DataFrame, **added: DataType) -> StructType:
    """The schema of ``df`` followed by nullable columns of the given types."""
    return StructType([*df.schema.fields, *(StructField(name, kind) for name, kind in added.items())])
