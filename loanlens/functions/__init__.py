"""Column expressions shared by the operators (all JVM-side built-ins)."""

from loanlens.functions.columns import (
    bin_start,
    is_missing,
    nan_to_null,
    number_fields,
    squared_distance,
    text_of,
)

__all__ = ["bin_start", "is_missing", "nan_to_null", "number_fields",
           "squared_distance", "text_of"]
