"""Raw table schemas and readers (Parquet folders, catalog tables, seed CSVs)."""

from ordermart.sources.schemas import RAW_SCHEMAS, raw_schema
from ordermart.sources.raw import read_raw, read_raw_tables, register_sources, read_source, RAW_TABLES
from ordermart.sources.seeds import write_seed_csv, load_seed

__all__ = [
    "RAW_SCHEMAS",
    "raw_schema",
    "read_raw",
    "read_raw_tables",
    "register_sources",
    "read_source",
    "RAW_TABLES",
    "write_seed_csv",
    "load_seed",
]
