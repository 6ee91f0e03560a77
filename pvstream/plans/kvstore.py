"""Reconciling and backfilling the key-value store of daily totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Stored text that is a whole number: optional minus and ASCII digits, nothing else.
DECIMAL_TEXT = r"^-?[0-9]+\z"


def stored_number(text: F.Column) -> F.Column:
    """The stored text as a 64-bit number, or null when it is not plain decimal text in range."""
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("long"))


def reconcile(store: DataFrame, expected: DataFrame) -> DataFrame:
    """Compare stored values with the totals a job would have left, key by exact key.

    ``expected`` has ``(key, expected)``.  Status is ``missing``, ``extra``,
    ``unparseable``, ``match`` or ``differs``, tested in that order.
    """
    stored = store.select("key", F.col("value").alias("stored"))
    joined = stored.join(expected.select("key", "expected"), on="key", how="full_outer")
    number = stored_number(F.col("stored"))
    status = (
        F.when(F.col("stored").isNull(), F.lit("missing"))
        .when(F.col("expected").isNull(), F.lit("extra"))
        .when(number.isNull(), F.lit("unparseable"))
        .when(number == F.col("expected"), F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return joined.select("key", "stored", "expected", status.alias("status"))
