"""Column expressions shared by the operators; all are built-in Spark SQL, no Python UDFs."""

from tabwright.functions.columns import (
    bin_index,
    bin_edge,
    cap_column,
    dollars,
    is_float_type,
    is_missing,
    keyed_unit,
    numeric_columns,
    present,
    safe_z,
)

__all__ = [
    "bin_index",
    "bin_edge",
    "cap_column",
    "dollars",
    "is_float_type",
    "is_missing",
    "keyed_unit",
    "numeric_columns",
    "present",
    "safe_z",
]
