"""Writers for result tables and landing of source files."""

from entitymerge.sinks.writers import read_written, stamp_ingestion, write_table

__all__ = ["read_written", "write_table"]
