"""Page-view analytics on Spark: decode JSON page views, window them by local day,
and report exact and running totals in batch or as Structured Streaming jobs.

Every operator is a ``DataFrame -> DataFrame`` function, so jobs compose with
``df.transform`` and the same code serves a batch table and a micro-batch.
"""

from pvstream.config import Defaults

__all__ = ["Defaults"]
