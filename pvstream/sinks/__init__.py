"""Where results go: console lines, a key-value store, append-only tables and topics."""

from pvstream.sinks.console import print_lines, tuple_lines
from pvstream.sinks.keyed import KeyedTable
from pvstream.sinks.kv import KeyValueTable, set_with_client
from pvstream.sinks.options import AppendTableSink, validate_sink_options
from pvstream.sinks.publish import publish_messages

__all__ = [
    "print_lines",
    "tuple_lines",
    "KeyedTable",
    "KeyValueTable",
    "set_with_client",
    "AppendTableSink",
    "validate_sink_options",
    "publish_messages",
]
