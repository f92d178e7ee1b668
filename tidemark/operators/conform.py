"""Conforming a batch to a declared target schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """A batch does not fit the declared schema."""


def conform_schema(df: DataFrame, schema: StructType, *, by_position: bool = True) -> DataFrame:
    """Give ``df`` the declared names, order and types of ``schema``.

    Columns are bound by position (or by name when ``by_position`` is False).
    A batch with a different column count is rejected at once; a value that
    cannot be cast fails the job when it is evaluated (``raise_error``), rather
    than silently becoming NULL. Values that already have the declared type are
    passed through untouched.
    """
    if by_position:
        if len(df.columns) != len(schema.fields):
            raise SchemaMismatch(
                f"batch has {len(df.columns)} columns, schema declares {len(schema.fields)}: "
                f"{df.columns} vs {schema.names}")
        renamed = df.toDF(*schema.names)
    else:
        missing = [n for n in schema.names if n not in df.columns]
        if missing:
            raise SchemaMismatch(f"batch lacks columns {missing}")
        renamed = df.select(*schema.names)

    current = {f.name: f.dataType for f in renamed.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if current[field.name] == field.dataType:
            cols.append(c)
            continue
        cast = c.try_cast(field.dataType)
        checked = F.when(
            c.isNotNull() & cast.isNull(),
            F.raise_error(F.concat(
                F.lit(f"value of column {field.name} cannot be cast to "
                      f"{field.dataType.simpleString()}: "), c.cast("string"))),
        ).otherwise(cast)
        cols.append(checked.alias(field.name))
    return renamed.select(*cols)
