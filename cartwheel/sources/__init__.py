"""Table readers with declared schemas, and CSV scans and sinks."""

from cartwheel.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
