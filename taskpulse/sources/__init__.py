"""Readers and writers for the work-tracking tables."""

from taskpulse.sources.tables import Tables, load_tables, read_table, read_change_stream
from taskpulse.sources.storage import latest_complete, new_location, read_written, shared_dir, write_once, write_table

__all__ = [
    "Tables", "load_tables", "read_table", "read_change_stream",
    "shared_dir", "new_location", "write_table", "write_once", "read_written", "latest_complete",
]
