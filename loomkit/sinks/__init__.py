"""Output folders with generations, and delimited text writers."""

from loomkit.sinks.outputs import (
    batch_generation,
    committed_batches,
    latest_batch,
    delimited_line,
    join_list,
    latest_generation,
    list_dir,
    mark_complete,
    new_generation,
    path_exists,
    write_delimited,
    write_report,
)

__all__ = [
    "batch_generation",
    "committed_batches",
    "latest_batch",
    "delimited_line",
    "join_list",
    "latest_generation",
    "list_dir",
    "mark_complete",
    "new_generation",
    "path_exists",
    "write_delimited",
    "write_report",
]
