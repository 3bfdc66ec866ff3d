"""Column expressions shared by the operators (all JVM-side built-ins)."""

from candlestack.functions.columns import (
    NUMERIC_COLUMNS,
    PRICE_COLUMNS,
    advancement,
    daily_return,
    nan_to_null,
    safe_corr,
    split_bucket,
)

__all__ = [
    "NUMERIC_COLUMNS",
    "PRICE_COLUMNS",
    "advancement",
    "daily_return",
    "nan_to_null",
    "safe_corr",
    "split_bucket",
]
