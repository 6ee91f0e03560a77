"""Where page views come from: landed tables, the broker topic and landed files."""

from pvstream.sources.tables import read_table
from pvstream.sources.topic import TOPIC_SCHEMA, read_topic_stream
from pvstream.sources.files import LINE_SCHEMA, landed_lines, read_landed_file_stream

__all__ = [
    "read_table",
    "TOPIC_SCHEMA",
    "read_topic_stream",
    "LINE_SCHEMA",
    "landed_lines",
    "read_landed_file_stream",
]
