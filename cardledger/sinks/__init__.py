"""Output writers: replaced tables as snapshots, appends, per-key outputs."""

from cardledger.sinks.files import (
    append_table,
    completed_runs,
    current_keys,
    exists,
    persist_table,
    read_by_key,
    read_current,
    read_latest_snapshot,
    replace_table,
    write_bucketed_snapshot,
    write_by_key,
    write_snapshot,
)

__all__ = [
    "append_table", "completed_runs", "current_keys", "exists", "persist_table",
    "read_by_key", "read_current", "read_latest_snapshot", "replace_table", "write_bucketed_snapshot",
    "write_by_key", "write_snapshot",
]
