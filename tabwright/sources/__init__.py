"""Sources and sinks: CSV files and raw delivery lines, parquet tables, saved model parameters."""

from tabwright.sources.csv import (
    HOUSING_CSV_FIELDS,
    parse_delimited_lines,
    quarantine,
    read_csv,
    read_text_lines,
    valid_rows,
    write_csv,
)
from tabwright.sources.models import load_cleaning_state, load_model, parameters_frame, save_model

__all__ = [
    "HOUSING_CSV_FIELDS",
    "load_cleaning_state",
    "load_model",
    "parameters_frame",
    "parse_delimited_lines",
    "quarantine",
    "read_csv",
    "read_text_lines",
    "save_model",
    "valid_rows",
    "write_csv",
]
