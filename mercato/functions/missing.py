"""Missing values: NULL everywhere, and NaN in floating-point columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOATS = (T.DoubleType, T.FloatType)


def is_float_type(dtype: T.DataType) -> bool:
    """Whether NaN can occur in columns of this type."""
    return isinstance(dtype, _FLOATS)


def is_missing(name: str, dtype: T.DataType) -> Column:
    """True where the value is NULL, or NaN for a floating-point column."""
    col = F.col(name)
    if is_float_type(dtype):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def nan_as_null(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the floating-point columns (all of them by default).

    Spark keeps NaN apart from NULL and orders it above every number, so
    ``NaN >= 4`` is true; data where NaN means "unknown" must convert it first.
    """
    names = cols or [f.name for f in df.schema.fields if is_float_type(f.dataType)]
    return df.withColumns({n: F.nanvl(F.col(n), F.lit(None).cast("double")) for n in names})
