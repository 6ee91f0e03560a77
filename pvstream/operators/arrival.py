"""Scans in arrival order that stay parallel.

Some results depend on every earlier message: the exact watermark at each
arrival, or an event's rank within its window.  Both are prefix scans.  The
messages are range-partitioned on their arrival order into blocks of similar
size (the key is unique, so no block can be hot), each block is scanned in one
task, and a small table of per-block summaries supplies what the earlier
blocks contributed.  The block summaries are read from the same shuffle as the
scan, so the data is exchanged once.

The per-block scan runs as ``mapInPandas`` over Arrow batches; its functions
are closures over numpy and pandas only, so executors need nothing else.

Range bounds are sampled when the shuffle is planned, so two plans over the
same rows could cut different blocks.  The sorted blocks are therefore
checkpointed once to the shared checkpoint folder, and every later step reads
the same blocks; a lost executor re-reads them rather than re-cutting them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pvstream.session import checkpoint_root


def arrival_blocks(df: DataFrame, order: Sequence[str], blocks: int | None = None) -> DataFrame:
    """Range-partition on the arrival order, sort each block and tag rows with their block.

    Without ``blocks``, the session's shuffle partitions are cut and adaptive
    execution merges neighbouring ranges up to its advisory partition size;
    merged ranges stay contiguous, so block numbers still follow arrival
    order.  The result is checkpointed (see the module notes), so it is
    computed here, once, and its block numbers are fixed.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order) if blocks is None else df.repartitionByRange(blocks, *order)
    ranged = ranged.sortWithinPartitions(*order)
    return ranged.withColumn("_blk", F.spark_partition_id()).checkpoint(eager=True)


def _rank_scan(key: str, out: str):
    def scan(batches):
        import numpy as np
        import pandas as pd

        seen: dict = {}
        for pdf in batches:
            if pdf.empty:
                pdf[out] = np.zeros(0, dtype="int64")
                yield pdf
                continue
            keys = pdf[key]
            local = pdf.groupby(key, sort=False).cumcount().to_numpy(dtype="int64") + 1
            base = keys.map(seen).fillna(0).to_numpy(dtype="int64")
            ranks = local + base
            last = pd.Series(ranks, index=keys.to_numpy()).groupby(level=0).max()
            seen.update(last.to_dict())
            pdf[out] = ranks
            yield pdf

    return scan


def _prefix_max_scan(col: str, out: str):
    def scan(batches):
        import numpy as np

        best = -np.inf
        for pdf in batches:
            if pdf.empty:
                pdf[out] = np.zeros(0, dtype="float64")
                yield pdf
                continue
            values = pdf[col].to_numpy(dtype="float64", na_value=np.nan)
            filled = np.where(np.isnan(values), -np.inf, values)
            running = np.maximum.accumulate(np.concatenate(([best], filled)))
            before = running[:-1]
            best = running[-1]
            pdf[out] = np.where(np.isneginf(before), np.nan, before)
            yield pdf

    return scan


def rank_in_arrival_order(
    rows: DataFrame, order: Sequence[str], key: str, *, blocks: int | None = None, out: str = "pv"
) -> DataFrame:
    """Add ``out``: the 1-based position of each row among rows of the same ``key``, in arrival order.

    Rows must be unique in ``order``.  A hot key is spread over all blocks, so
    no task holds more than one block.
    """
    ranged = arrival_blocks(rows, order, blocks)
    per_block = ranged.groupBy("_blk", key).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.select("_blk", key, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.LongType(), False)])
    local = ranged.mapInPandas(_rank_scan(key, "_local"), schema)
    joined = local.join(offsets, on=["_blk", key], how="inner")
    return joined.withColumn(out, F.col("_before") + F.col("_local")).drop("_blk", "_before", "_local")


def prefix_max_before(
    rows: DataFrame, order: Sequence[str], value: str, *, blocks: int | None = None, out: str = "prefix_max"
) -> DataFrame:
    """Add ``out``: the largest ``value`` over rows that arrived strictly earlier, or null.

    ``value`` must be a number of at most 2**53 in magnitude (epoch milliseconds are).
    """
    ranged = arrival_blocks(rows, order, blocks)
    block_max = ranged.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    # One row per block: at most the shuffle partition count, so this table is small and bounded.
    earlier = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = block_max.select("_blk", F.max("_bmax").over(earlier).alias("_carry"))
    schema = T.StructType(ranged.schema.fields + [T.StructField("_local_max", T.DoubleType())])
    local = ranged.mapInPandas(_prefix_max_scan(value, "_local_max"), schema)
    joined = local.join(F.broadcast(carried), on="_blk", how="left")
    best = F.greatest(F.col("_carry").cast("double"), F.col("_local_max"))
    return joined.withColumn(out, best).drop("_blk", "_carry", "_local_max")
