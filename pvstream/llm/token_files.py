"""Token ids in ORC files that can be read by stripe and looked up by document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pvstream.llm.common import slices, texts_of
from pvstream.llm.tokens import encoder

STORED = "doc_id long, file int, before long, n_tokens long, ids array<int>"


def write_token_files(
    docs: DataFrame, path: str, vocabulary: str, *, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Tokenise ``docs`` and write them to ORC files under the new folder ``path``, in ascending id order.

    Each row holds a document's ids, ``end_id`` last, as an integer list that ORC
    run-length encodes.  Row indexes and a Bloom filter on ``doc_id`` let a lookup
    skip stripes, and stripes can be read in parallel.  A null text counts as
    empty; null ids come first; repeated ids keep all their rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(vocabulary), np.array([end_id], "<u4").tobytes()
        file, before = TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            rows = [words.encode(t.decode("utf-8", "replace")) + end for t in texts_of(batch)]
            sizes = np.array([len(r) // 4 for r in rows], np.int64)
            ends = np.cumsum(sizes)
            ids = pa.Array.from_buffers(pa.int32(), int(sizes.sum()), [None, pa.py_buffer(b"".join(rows))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(rows), file, np.int32)),
                    pa.array(ends - sizes + before),
                    pa.array(sizes),
                    pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), ids),
                ],
                ["doc_id", "file", "before", "n_tokens", "ids"],
            )
            before += int(sizes.sum())
        words.rest()

    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    (
        docs.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(run, STORED)
        .write.option("compression", "zstd")
        .option("orc.create.index", "true")
        .option("orc.row.index.stride", "1000")
        .option("orc.bloom.filter.columns", "doc_id")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the number of ids of all documents before this one.
    """
    stored = spark.read.schema(STORED).orc(path)
    sizes = stored.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("base"))
    return stored.join(F.broadcast(bases), "file").select(
        "doc_id", (F.col("base") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def ids_checksum(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned crc32 of the ids as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, cuts = ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False), ids.offsets.to_pylist()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            columns = [c for n, c in zip(batch.schema.names, batch.columns, strict=True) if n != "ids"]
            names = [n for n in batch.schema.names if n != "ids"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids")
    return tokens.mapInArrow(run, f"{kept}, ids_crc32 long")
