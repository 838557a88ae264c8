"""Sources and sinks: the three discharge extracts in, report tables out."""

from wardstats.sources.extracts import (
    DIAGNOSES_SCHEMA,
    EXTRACT_FILES,
    PROCEDURES_SCHEMA,
    STAYS_SCHEMA,
    Extracts,
    extract_paths,
    load_raw,
    open_extracts,
    raw_stays,
    read_diagnoses,
    read_procedures,
    read_stays,
)

__all__ = [
    "DIAGNOSES_SCHEMA",
    "EXTRACT_FILES",
    "Extracts",
    "PROCEDURES_SCHEMA",
    "STAYS_SCHEMA",
    "extract_paths",
    "load_raw",
    "open_extracts",
    "raw_stays",
    "read_diagnoses",
    "read_procedures",
    "read_stays",
]
