"""Table schemas, readers and writers."""

from keelson.sources.tables import SCHEMAS, read_table, table_path
from keelson.sources.store import append, clone_empty, write_split, write_version

__all__ = ["SCHEMAS", "read_table", "table_path", "append", "clone_empty", "write_split", "write_version"]
