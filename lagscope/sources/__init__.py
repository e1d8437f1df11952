"""Readers and writers for topics, tables and the measurement store."""

from lagscope.sources.storage import new_work_dir, work_root
from lagscope.sources.topics import (
    TOPIC_SCHEMA,
    file_topic_files,
    read_topic,
    read_topic_stream,
    write_topic_stream,
)

__all__ = [
    "TOPIC_SCHEMA",
    "file_topic_files",
    "new_work_dir",
    "read_topic",
    "read_topic_stream",
    "work_root",
    "write_topic_stream",
]
