"""Publishing: views over plans, atomically replaced tables, and stored tables with versions."""

from ordermart.sinks.publish import clean_workspace, ensure_database, publish_file_view, publish_table, publish_view
from ordermart.sinks.stored import StoredTable

__all__ = ["publish_view", "publish_file_view", "publish_table", "ensure_database", "clean_workspace", "StoredTable"]
