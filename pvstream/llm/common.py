"""Helpers that the corpus operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvstream.llm.components import connected_components
from pvstream.session import run_folder


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Later steps reread the files instead of repeating the work, also after an
    executor was lost.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The texts of an Arrow batch as UTF-8 bytes; null gives an empty text."""
    return [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], rows: int = 2048) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that less is held at a time.

    After the last one, freed memory goes back to the system, as Spark keeps the
    idle Python processes of earlier stages beside the busy ones.
    """
    for batch in batches:
        for k in range(0, max(1, batch.num_rows), rows):
            yield batch.slice(k, rows)
        del batch
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def words_of(text: bytes) -> list[bytes]:
    """Words are runs of bytes other than the ASCII white space 0x20 and 0x09-0x0D."""
    return text.split()


def lower_words(text: bytes) -> list[bytes]:
    """The words with only A-Z lower-cased, as ``bytes.lower`` does."""
    return text.lower().split()


def fold(doc_id: Column, folds: int = 5) -> Column:
    """The fold 0 to ``folds - 1`` of a document: crc32 of its id as text (a null id is in fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0))


def seeded_sample(rows: DataFrame, group: str, most: int) -> DataFrame:
    """Up to about ``most`` rows of each ``group``, picked by a seeded hash of all their columns; a small group stays whole.

    Every task gets the share of each group, which is less than the sample, so there may be as many groups as
    the caller can hold the sample of.
    """
    share = rows.groupBy(group).agg((F.lit(float(most)) / F.count(F.lit(1))).alias("_share"))
    drawn = F.pmod(F.xxhash64(F.lit(11), *rows.columns), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(share), group).where(drawn < F.col("_share")).drop("_share")


#: Bits of the filter in ``possibly_among``, 16 MB in all.
FILTER_BITS = 1 << 27


def possibly_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` occurs in ``ids``, and a few others, found without moving the rows.

    The ids are hashed into a bitmap of fixed size that every task gets.  The fuller it
    is, the more other rows pass, so an exact join has to follow.
    """

    def spot(id_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.lit(FILTER_BITS)) + 1

    bits = ids.select(spot("id").alias("_spot")).groupBy(F.bitmap_bucket_number("_spot").alias("_part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("_spot")).alias("_bits"))
    placed = rows.withColumn("_part", F.bitmap_bucket_number(spot("id"))).withColumn("_at", F.bitmap_bit_position(spot("id")))
    is_set = F.expr("shiftright(CAST(conv(hex(substring(_bits, CAST(_at DIV 8 AS INT) + 1, 1)), 16, 10) AS INT), CAST(_at % 8 AS INT)) & 1 = 1")
    return placed.join(F.broadcast(bits), "_part").where(is_set).select(*rows.columns)


def local_components(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``left[k] - right[k]`` reach."""
    label = np.arange(n)
    while True:
        before = label.copy()
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, left, low)
        np.minimum.at(label, right, low)
        label = label[label]
        if np.array_equal(before, label):
            return label


def merged_copies(rows: DataFrame) -> DataFrame:
    """``(id, head, copies)`` for rows ``(id, digest)``: the smallest id with the same digest, and how many ids share it."""
    same = rows.groupBy("digest").agg(F.min("id").alias("head"), F.count_distinct("id").alias("copies"))
    return rows.join(same, "digest").select("id", "head", "copies").distinct()


def links_of_copies(copies: DataFrame, found: DataFrame) -> DataFrame:
    """``(id, n_links)``: each id links with its other copies and with all copies its head was found to link with."""
    linked = found.groupBy(F.col("id").alias("head")).agg(F.sum("links").alias("links"))
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return copies.join(linked, "head", "left").groupBy("id").agg(F.sum(links).cast("long").alias("n_links"))


def linked_groups(copies: DataFrame, found: DataFrame) -> DataFrame:
    """``(id, component)`` over the links ``found(id, near)`` between heads and the copies of each head."""
    return connected_components(
        found.select(F.col("id").alias("a"), F.col("near").alias("b")).unionAll(
            copies.select(F.col("id").alias("a"), F.col("head").alias("b"))
        )
    )


def block_pairs(members: DataFrame, group: str, size: int) -> DataFrame:
    """Deal the rows of each group into blocks and repeat them for every pair of blocks.

    Adds ``cell``, ``i``, ``j`` and ``block``: any two rows of one group meet in
    exactly one ``(cell, i, j)``, when the rows of block ``i`` are compared with
    those of block ``j``.  Groups of up to ``size`` rows form one block, and
    several of them share a cell, so a cell holds about ``2 * size`` rows however
    large a group is.  ``members`` needs a column ``id``.
    """
    counts = members.groupBy(group).agg(F.count(F.lit(1)).alias("_rows"))
    shared = members.count() // size + 1
    small = F.col("_rows") <= size
    blocks = F.ceil(F.col("_rows") / size).cast("int")
    return (
        members.join(counts, group)
        .withColumn("block", F.when(small, -1).otherwise(F.pmod(F.xxhash64("id"), blocks).cast("int")))
        .withColumn("_other", F.explode(F.when(small, F.array(F.lit(-1))).otherwise(F.sequence(F.lit(0), blocks - 1))))
        .withColumn("cell", F.when(small, F.pmod(F.xxhash64(group), F.lit(shared))).otherwise(F.col(group)))
        .withColumn("i", F.least("block", "_other"))
        .withColumn("j", F.greatest("block", "_other"))
        .drop("_rows", "_other")
    )
