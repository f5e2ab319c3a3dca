"""Sources: table readers, text folders, message-bus records, custom streams."""

from tidemark.sources.tables import (IDENTITY, SCHEMAS, distinct_records,
                                     read_table, table_path)

__all__ = ["IDENTITY", "SCHEMAS", "distinct_records", "read_table", "table_path"]
