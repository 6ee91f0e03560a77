"""As-of lookups: what was known of a group up to a point, by a sorted merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvstream.operators.arrival import arrival_blocks


def latest_up_to(probes: DataFrame, facts: DataFrame, by: Sequence[str], at: str, value: str, *, blocks: int | None = None) -> DataFrame:
    """Add ``value`` to each probe: the largest one among facts of the same ``by`` with ``at`` up to its own, or null.

    Facts and probes are sorted together once and cut into blocks of similar size,
    so neither a large group nor a long history lands in one task, and no pair of rows
    is ever formed.  Each block finds its running maximum; a table of one row per block
    and group supplies what earlier blocks held.  Probes keep all their columns and repeats.
    """
    probe = F.struct(*[F.col(c) for c in probes.columns])
    probe_type = probes.select(probe.alias("p")).schema["p"].dataType
    merged = facts.select(*by, at, F.col(value).alias("_value"), F.lit(None).cast(probe_type).alias("_probe")).unionAll(
        probes.select(*by, at, F.lit(None).cast(facts.schema[value].dataType), probe)
    )
    placed = arrival_blocks(merged, [*by, at], blocks)
    inside = Window.partitionBy("_blk", *by).orderBy(at).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = placed.withColumn("_here", F.max("_value").over(inside)).where("_probe IS NOT NULL")
    earlier = Window.partitionBy(*by).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(*by, "_blk").agg(F.max("_value").alias("_most")).withColumn("_before", F.max("_most").over(earlier))
    joined = found.join(carried.select(*by, "_blk", "_before"), [*by, "_blk"])
    return joined.select("_probe.*", F.greatest("_here", "_before").alias(value))
