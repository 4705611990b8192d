"""Declared schemas, raw-text parsers, table readers and writers."""

from fieldwork.sources.tables import (
    BAR_SIGNALS,
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    read_csv,
    read_csv_inferred,
    read_lines,
    read_table,
)

__all__ = [
    "BAR_SIGNALS",
    "INCIDENT_COLUMNS",
    "INCIDENT_SCHEMA",
    "read_csv",
    "read_csv_inferred",
    "read_lines",
    "read_table",
]
