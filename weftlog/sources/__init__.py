"""Readers, writers and work folders: where data enters and leaves the jobs."""

from weftlog.sources.files import read_lines, read_table, write_lines
from weftlog.sources.streams import stream_lines
from weftlog.sources.workspace import checkpoint_root, work_dir

__all__ = ["checkpoint_root", "read_lines", "read_table", "stream_lines", "work_dir", "write_lines"]
