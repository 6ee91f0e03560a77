"""Near-duplicate embeddings by cosine, found with int8 tile products."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import linked_groups, links_of_copies, local_components, merged_copies, saved

#: Fewer vectors than this are not dealt into several blocks.
LEAST_BLOCK = 2048
#: Bytes of codes that a block holds at most.
BLOCK_BYTES = 32 << 20
#: Vectors on each side of the products that a tile is worked through in.
STEP = 2048

QUANTISED = "id long, digest binary, codes binary, rest binary, scale double, rest_scale double, error double, rest_error double"
LINKS = "id long, near long, links long, sure boolean"


def _unit(values: pa.Array) -> tuple[np.ndarray, np.ndarray] | None:
    """A vector as doubles and as a unit vector, or None if it has no direction."""
    if values is None or values.null_count or not len(values):
        return None
    x = values.to_numpy(zero_copy_only=False).astype(np.float64)
    largest = np.abs(x).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    unit = x / largest
    return x, unit / np.linalg.norm(unit)


def _coded(x: np.ndarray) -> tuple[np.ndarray, float, np.ndarray]:
    """``x`` as int8 codes with their scale, and what rounding left out."""
    scale = np.abs(x).max() / 127
    codes = np.rint(x / scale).astype(np.int8) if scale else np.zeros(len(x), np.int8)
    return codes, scale, x - codes * scale


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unit vectors as int8 codes, the remainder as further int8 codes, and the exact norm of what each rounding left out."""
    for batch in batches:
        ids, rows = [], []
        for i, vector in zip(batch.column("id").to_pylist(), batch.column("vector"), strict=True):
            found = _unit(vector.values)
            if found is None:
                continue
            codes, scale, left = _coded(found[1])
            rest, rest_scale, least = _coded(left)
            ids.append(i)
            digest = xxhash.xxh3_128_digest(found[0].tobytes())
            rows.append((digest, codes.tobytes(), rest.tobytes(), scale, rest_scale, np.linalg.norm(left), np.linalg.norm(least)))
        columns = list(zip(*rows, strict=True)) or [()] * 7
        kinds = [pa.binary()] * 3 + [pa.float64()] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
            ["id", "digest", "codes", "rest", "scale", "rest_scale", "error", "rest_error"],
        )


def tile_links(left: dict, right: dict, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of a ``left`` and a ``right`` vector whose cosine is, or may be, ``threshold`` or more, and which of them are sure.

    A cosine differs from the product of the codes by no more than ``error_x * |coded y| + error_y``, so most
    pairs are decided by it alone.  Those within that distance of the threshold are computed again with the
    codes of the remainder, which leaves only pairs within about 0.0001 of the threshold unsure.
    """
    # Covers the rounding of 32-bit sums over unit vectors.
    rounding = (left["codes"].shape[1] + 8) * 2.0**-23
    near = (left["codes"] * left["scale"][:, None].astype(np.float32)) @ (right["codes"] * right["scale"][:, None].astype(np.float32)).T
    # No coded vector is longer than 1 and its own error.
    most = left["error"].max() * (1 + right["error"].max()) + right["error"].max() + rounding
    a, b = np.divmod(np.flatnonzero(near >= np.float32(threshold - most - rounding)), near.shape[1])
    sure = near[a, b] >= threshold + most
    keep = sure.copy()
    close = np.flatnonzero(~sure)
    for at in range(0, len(close), 1 << 16):
        u = close[at : at + (1 << 16)]
        x, y = (
            side["codes"][k] * side["scale"][k, None] + side["rest"][k] * side["rest_scale"][k, None] for side, k in ((left, a[u]), (right, b[u]))
        )
        cosine = np.einsum("ij,ij->i", x, y)
        slack = left["rest_error"][a[u]] * (1 + right["rest_error"][b[u]]) + right["rest_error"][b[u]] + 1e-12
        keep[u], sure[u] = cosine >= threshold - slack, cosine >= threshold + slack
    return a[keep], b[keep], sure[keep]


def _join_tile(threshold: float):
    """Arrow function: the links within one pair of blocks, as counts and a spanning forest, and the unsure pairs in both directions."""

    def run(table: pa.Table) -> pa.Table:
        ids, first = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(pa.array(first))
        block, copies = table["block"].to_numpy(), table["copies"].to_numpy()
        sides = (table["i"][0].as_py(), table["j"][0].as_py())
        length = np.array([len(c) for c in table["codes"].to_pylist()])
        numbers = {c: table[c].to_numpy() for c in ("scale", "rest_scale", "error", "rest_error")}
        links, label, open_pairs = np.zeros(len(ids)), np.arange(len(ids)), []

        def part(rows: np.ndarray, size: int) -> dict:
            own = table.select(["codes", "rest"]).take(pa.array(rows))
            codes = {c: np.frombuffer(b"".join(own[c].to_pylist()), np.int8).reshape(-1, size) for c in ("codes", "rest")}
            return codes | {"codes": codes["codes"].astype(np.float32)} | {c: v[rows] for c, v in numbers.items()}

        for size in np.unique(length):
            rows, others = (np.flatnonzero((block == side) & (length == size)) for side in sides)
            for k in range(0, len(rows), STEP):
                own = rows[k : k + STEP]
                left = part(own, size)
                for m in range(k if sides[0] == sides[1] else 0, len(others), STEP):
                    other = others[m : m + STEP]
                    a, b, sure = tile_links(left, part(other, size), threshold)
                    a, b = own[a], other[b]
                    if sides[0] == sides[1]:
                        a, b, sure = a[a < b], b[a < b], sure[a < b]
                    open_pairs.append((a[~sure], b[~sure]))
                    a, b = a[sure], b[sure]
                    links += np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
                    apart = label[a] != label[b]
                    if apart.any():
                        label = local_components(len(ids), label[a[apart]], label[b[apart]])[label]
        linked = np.flatnonzero(links)
        a, b = (np.concatenate([p[k] for p in open_pairs] or [linked[:0]]) for k in (0, 1))
        return pa.table(
            {
                "id": ids[np.concatenate([linked, a, b])],
                "near": ids[np.concatenate([label[linked], b, a])],
                "links": np.concatenate([links[linked], copies[b], copies[a]]).astype(np.int64),
                "sure": np.arange(len(linked) + 2 * len(a)) < len(linked),
            }
        )

    return run


def block_count(rows: int, code_bytes: int, cores: int) -> int:
    """How many blocks to deal ``rows`` vectors into.

    Each vector is sent once for every block, so there are only as many as keep all cores busy with a few
    tiles each, until a block would hold more than ``BLOCK_BYTES``.
    """
    busy = min(math.ceil(math.sqrt(6 * cores)), math.ceil(rows / LEAST_BLOCK))
    return max(1, busy, math.ceil(rows * code_bytes / BLOCK_BYTES))


def tiles(members: DataFrame, blocks: int) -> DataFrame:
    """Repeat the rows for every block, so that any two meet in exactly one ``(i, j)``, as rows of ``block`` i and j."""
    dealt = members.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    met = dealt.withColumn("i", F.least("block", "_other")).withColumn("j", F.greatest("block", "_other")).drop("_other")
    # Tiles are few and small but take long, so they are not put together by their size.
    return met.repartition(2 * blocks * (blocks + 1), "i", "j")


def _reaching(threshold: float):
    """Arrow function: the pairs whose whole vectors have a cosine of ``threshold`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = []
            for x, y in zip(batch.column("vector"), batch.column("near_vector"), strict=True):
                # Rows that repeat an id may hold another vector, or none.
                x, y = _unit(x.values), _unit(y.values)
                reached.append(x is not None and y is not None and len(x[1]) == len(y[1]) and bool(x[1] @ y[1] >= threshold))
            yield batch.select(["id", "near", "links"]).filter(pa.array(reached, pa.bool_()))

    return run


def embedding_near_duplicates(
    vectors: DataFrame, *, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Link vectors whose cosine is ``threshold`` or more and group what links reach.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id that links reach, itself included)
    and ``kept`` (whether it is that smallest one).

    Equal vectors are merged first; each two blocks of the others then meet in one
    task as a tile.  Only their int8 codes are sent there, and whole vectors are
    looked up for the few pairs that the codes cannot decide.  Work grows with the
    square of the number of distinct vectors, memory only with the block.  Links
    leave a tile as counts and a spanning forest.

    Vectors that are null, empty or zero, or that hold null or non-finite
    components, link with nothing, and so do vectors of different lengths.  A row
    with a null id has no links, a null component and is kept.  Rows that repeat
    an id count as one vector.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    coded = saved(rows.where("id is not null").mapInArrow(_quantise, QUANTISED), "embedding-codes")
    copies = saved(merged_copies(coded.select("id", "digest")), "embedding-copies")
    heads = copies.where("id = head").select("id", "copies").distinct()
    members = coded.drop("digest").join(heads, "id")
    count, width = coded.agg(F.count(F.lit(1)), F.coalesce(F.max(F.length("codes")), F.lit(0))).first()
    blocks = block_count(count, 2 * width, vectors.sparkSession.sparkContext.defaultParallelism)
    met = saved(tiles(members, blocks).groupBy("i", "j").applyInArrow(_join_tile(threshold), LINKS), "embedding-links")
    pairs = met.where("NOT sure").join(rows, "id").join(rows.select(F.col("id").alias("near"), F.col("vector").alias("near_vector")), "near")
    decided = saved(pairs.select("id", "near", "links", "vector", "near_vector").mapInArrow(_reaching(threshold), "id long, near long, links long").distinct(), "embedding-pairs")
    found = met.where("sure").drop("sure").unionAll(decided)
    return (
        rows.select("id")
        .join(links_of_copies(copies, found), "id", "left")
        .join(linked_groups(copies, found), "id", "left")
        .select(
            F.col("id").alias(id_col),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id").eqNullSafe(F.col("id"))).alias("kept"),
        )
    )
