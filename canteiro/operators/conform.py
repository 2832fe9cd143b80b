"""Conform untyped data to a target schema without dropping rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DateType,
    DoubleType,
    StructField,
    StructType,
    TimestampNTZType,
)

from canteiro.functions.dates import iso_date_or_null, iso_timestamp_or_null
from canteiro.functions.names import named
from canteiro.functions.numbers import number_or_zero

_PARSERS_BY_TYPE = {
    DateType: iso_date_or_null,
    TimestampNTZType: iso_timestamp_or_null,
    DoubleType: number_or_zero,
}


def conform_schema(
    df: DataFrame, schema: StructType, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns followed by the columns of ``schema``, cast to their declared types.

    Missing columns are treated as null. Unparseable dates and timestamps become null; unparseable doubles become 0.0.
    """
    existing_cols = set(df.columns)

    def cast_field(field: StructField) -> Column:
        value = named(field.name) if field.name in existing_cols else lit(None)
        parser = _PARSERS_BY_TYPE.get(type(field.dataType))
        return (
            parser(value.cast("string")) if parser else value.try_cast(field.dataType)
        ).alias(field.name)

    return df.select(*keep, *map(cast_field, schema))
