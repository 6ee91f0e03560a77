"""Structured Streaming jobs for live daily totals.

The jobs read the topic (or landed files) as a stream and process each
micro-batch with the batch operators, carrying a small state between batches.
"""

from pvstream.streaming.processor import DailyTotalsProcessor, StreamOutputs

__all__ = ["DailyTotalsProcessor", "StreamOutputs"]
