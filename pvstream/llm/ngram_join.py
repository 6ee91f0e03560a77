"""Near-duplicate join of documents by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pvstream.llm.common import (
    block_pairs,
    linked_groups,
    links_of_copies,
    local_components,
    lower_words,
    merged_copies,
    possibly_among,
    saved,
    slices,
    texts_of,
)
from pvstream.llm.components import connected_components

#: A trie level covers this many of the leading bits of an n-gram's hash.
LEVEL_BITS = 4
#: Documents a block of the trie join holds.
BLOCK = 384
#: Chance that a pair exactly at the threshold shares no band of minima.
MISS = 1e-9
#: Minima that a band joins.
BAND_ROWS = 6


def shingles(text: bytes, n: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word n-grams.

    A text of fewer than ``n`` words has its whole word sequence as one n-gram;
    a text without words has none.
    """
    words = lower_words(text)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(n, len(words))
    out = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ hashes[k : len(hashes) - width + k + 1]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
    return np.unique(out)


def bands_for(percent: int) -> int:
    """Bands needed so that a pair at the threshold misses all of them with chance ``MISS``."""
    return 1 if percent >= 100 else math.ceil(math.log(MISS) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def band_keys(grams: np.ndarray, factors: np.ndarray, masks: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of minima under ``len(factors)`` random hash functions."""
    low = np.full(len(factors), 0xFFFFFFFF, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 512):
        np.minimum(low, ((short[k : k + 512, None] ^ masks) * factors).min(0), out=low)
    keys = np.arange(len(factors) // BAND_ROWS, dtype=np.uint64)
    for row in low.reshape(-1, BAND_ROWS).T.astype(np.uint64):
        keys = (keys ^ row) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys


class Trie:
    """Ordered n-gram sets as a prefix tree, each level a range of the global order.

    Sets that agree on all n-grams up to a level share that level's node.
    """

    def __init__(self, levels: list[np.ndarray], sizes: np.ndarray, held: list[np.ndarray]):
        """``levels[l][d]`` numbers the content of set ``d`` at level ``l``; ``held`` counts it."""
        node, left = np.zeros(len(sizes), np.int64), sizes.astype(np.int64)
        self.first, self.children, self.content, self.rest, self.least = [], [], [], [], []
        parents = 1
        for content, count in zip(levels, held, strict=True):
            left = left - count
            key, at, child = np.unique(node * (content.max() + 1) + content, return_index=True, return_inverse=True)
            parent = node[at]
            self.first.append(np.searchsorted(parent, np.arange(parents)))
            self.children.append(np.bincount(parent, minlength=parents))
            self.content.append(content[at])
            rest, least = np.zeros(len(key), np.int64), np.full(len(key), np.iinfo(np.int64).max)
            np.maximum.at(rest, child, left)
            np.minimum.at(least, child, sizes)
            self.rest.append(rest)
            self.least.append(least)
            node, parents = child, len(key)
        order = np.argsort(node, kind="stable")
        self.leaves, self.at = order, np.searchsorted(node[order], np.arange(parents + 1))


def _expand(a: np.ndarray, b: np.ndarray, first: tuple, count: tuple) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All pairs of a child of ``a[k]`` and a child of ``b[k]``, with their ``k``."""
    na, nb = count[0][a], count[1][b]
    each = na * nb
    k = np.repeat(np.arange(len(a)), each)
    step = np.arange(len(k)) - np.repeat(np.cumsum(each) - each, each)
    return first[0][a][k] + step // nb[k], first[1][b][k] + step % nb[k], k


def trie_join(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of one set of ``left`` and one of ``right`` whose Jaccard similarity is ``percent`` or more.

    Both sides' tries are walked together from the root.  A pair of nodes carries
    the overlap of their paths, computed once for all sets below them, and goes
    no further when even a full match of the remaining n-grams would stay below
    the threshold.
    """
    sizes = np.array([len(s) for s in sets])
    grams, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    level_of = (grams >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)
    numbers, held, overlaps = [], [], []
    in_left, in_right = np.isin(np.arange(len(sets)), left), np.isin(np.arange(len(sets)), right)
    for level in range(1 << LEVEL_BITS):
        g, o = grams[level_of == level], owner[level_of == level]
        count = np.bincount(o, minlength=len(sets))
        digest = np.zeros(len(sets), np.uint64)
        np.add.at(digest, o, (g ^ (g >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9))
        _, at, content = np.unique(digest, return_index=True, return_inverse=True)
        numbers.append(content)
        held.append(count)
        # Only n-grams that two contents hold can overlap.
        own = np.isin(o, at)
        _, column, found = np.unique(g[own], return_inverse=True, return_counts=True)
        shared = found[column] > 1
        columns, column = np.unique(column[shared], return_inverse=True)
        rows = content[o[own][shared]]
        total = np.zeros((len(at), len(at)), np.float32)
        for k in range(0, len(columns), 4096):
            part = (column >= k) & (column < k + 4096)
            table = np.zeros((len(at), min(4096, len(columns) - k)), np.float32)
            table[rows[part], column[part] - k] = 1
            total += table @ table.T
        np.fill_diagonal(total, count[at])
        overlaps.append(total)
    tries = [Trie([n[side] for n in numbers], sizes[side], [h[side] for h in held]) for side in (np.flatnonzero(in_left), np.flatnonzero(in_right))]
    p, q = tries
    a = b = overlap = np.zeros(1, np.int64)
    for level, total in enumerate(overlaps):
        a, b, k = _expand(a, b, (p.first[level], q.first[level]), (p.children[level], q.children[level]))
        overlap = overlap[k] + total[p.content[level][a], q.content[level][b]].astype(np.int64)
        most = overlap + np.minimum(p.rest[level][a], q.rest[level][b])
        keep = (100 + percent) * most >= percent * (p.least[level][a] + q.least[level][b])
        a, b, overlap = a[keep], b[keep], overlap[keep]
    counts = (np.diff(p.at), np.diff(q.at))
    a, b, _ = _expand(a, b, (p.at, q.at), counts)
    return np.flatnonzero(in_left)[p.leaves[a]], np.flatnonzero(in_right)[q.leaves[b]]


def _sketch(n: int, percent: int):
    """Arrow function: each document's set size, set digest and the band keys it holds first in its batch."""
    random = np.random.default_rng(20)
    bands = bands_for(percent)
    factors = random.integers(0, 1 << 32, bands * BAND_ROWS, np.uint32) | np.uint32(1)
    masks = random.integers(0, 1 << 32, bands * BAND_ROWS, np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10_000):
            ids = batch.column("id").to_numpy(zero_copy_only=False)
            seen: dict[bytes, int] = {}
            sizes, digests, keys, owners = [], [], [], []
            for row, text in enumerate(texts_of(batch)):
                grams = shingles(text, n)
                sizes.append(len(grams))
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()) if len(grams) else None)
                if len(grams) and seen.setdefault(digests[-1], row) == row:
                    keys.append(band_keys(grams, factors, masks))
                    owners.append(np.full(bands, row))
            link_of, links = [[] for _ in sizes], [[] for _ in sizes]
            if keys:
                key, owner = np.concatenate(keys), np.concatenate(owners)
                order = np.lexsort((owner, key))
                key, owner = key[order], owner[order]
                start = np.append(True, key[1:] != key[:-1])
                head = owner[start][np.cumsum(start) - 1]
                for row, k in zip(owner[start].tolist(), key[start].view(np.int64).tolist(), strict=True):
                    link_of[row].append(k)
                for row, other in set(zip(owner[~start].tolist(), head[~start].tolist(), strict=True)):
                    links[row].append(int(ids[other]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(link_of, pa.list_(pa.int64())),
                    pa.array(links, pa.list_(pa.int64())),
                ],
                ["id", "n_shingles", "digest", "keys", "near"],
            )

    return run


def _join_cell(n: int, percent: int):
    """Arrow function: the links that one cell's trie join finds, as counts and a spanning forest."""

    def run(table: pa.Table) -> pa.Table:
        texts = table["text"].cast(pa.binary()).to_pylist()
        rows = list(dict(zip(zip(table["id"].to_pylist(), texts, strict=True), range(len(texts)), strict=True)).values())
        ids, block, copies = (table[c].to_numpy()[rows] for c in ("id", "block", "copies"))
        sets = [shingles(texts[r], n) for r in rows]
        i, j = table["i"][0].as_py(), table["j"][0].as_py()
        left, right = np.flatnonzero(block == i), np.flatnonzero(block == j)
        out_ids = out_near = out_links = np.empty(0, np.int64)
        if len(left) and len(right):
            a, b = trie_join(sets, left, right, percent)
            once = (ids[a] != ids[b]) & ((a < b) | (i != j))
            a, b = a[once], b[once]
            links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
            linked = np.flatnonzero(links)
            out_ids, out_links = ids[linked], links[linked].astype(np.int64)
            out_near = ids[local_components(len(ids), a, b)[linked]]
        return pa.table({"id": out_ids, "near": out_near, "links": out_links})

    return run


def ngram_jaccard_join(docs: DataFrame, *, n: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose word n-gram sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its set),
    ``n_links`` (other documents linked with it directly) and ``component_id``
    (smallest id that links reach, itself included).

    Documents with equal sets are merged first.  Bands of minimum hashes then
    gather the sets that may be similar (a pair at the threshold is missed with
    a chance below 1e-9), and within each gathering a prefix-tree join finds
    every pair exactly.  Gatherings of any size are dealt into blocks, so no
    task holds more than two blocks, and links leave a task as counts and a
    spanning forest, never as all pairs.

    Null and empty texts link with nothing.  A row with a null id keeps its set
    size, has no links and a null component.  Rows that repeat an id count as
    one document when links are followed.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = docs.where("id is not null")
    sets = saved(
        known.mapInArrow(
            _sketch(n, percent), "id long, n_shingles long, digest binary, keys array<long>, near array<long>"
        ),
        "ngram-sets",
    )
    heads = saved(merged_copies(sets.where("n_shingles > 0").select("id", "digest")), "ngram-copies")

    # A batch keeps one document for each band key, so a key meets at most one row from each batch here.
    banded = sets.select("id", F.explode("keys").alias("key"))
    before = F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    across = banded.select("id", before.alias("other")).where("other is not null")
    within = sets.select("id", F.explode("near").alias("other"))
    copies = heads.select("id", F.col("head").alias("other"))
    near = across.unionAll(within).unionAll(copies).select(F.col("id").alias("a"), F.col("other").alias("b"))
    gathered = connected_components(near)

    members = (
        heads.where("id = head").select("id", "copies").distinct().join(gathered, "id").select("id", "copies", "component")
    )
    members = saved(members, "ngram-members")
    # A set that is alone in its gathering, with no other than exact copies, has nothing to be compared with.
    several = members.groupBy("component").agg(F.count(F.lit(1)).alias("_sets")).where("_sets > 1").select("component")
    cells = saved(block_pairs(members.join(several, "component"), "component", BLOCK), "ngram-cells")
    found = saved(
        possibly_among(known, cells.select("id"))
        .join(cells.hint("merge"), "id")
        .select("cell", "i", "j", "block", "id", "copies", "text")
        .groupBy("cell", "i", "j")
        .applyInArrow(_join_cell(n, percent), "id long, near long, links long"),
        "ngram-links",
    )
    result = (
        sets.select("id", "n_shingles")
        .join(links_of_copies(heads, found), "id", "left")
        .join(linked_groups(heads, found), "id", "left")
    )
    lost = docs.where("id is null").mapInArrow(
        _sketch(n, percent), "id long, n_shingles long, digest binary, keys array<long>, near array<long>"
    )
    return result.select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).unionAll(lost.select(F.col("id"), "n_shingles", F.lit(0).cast("long"), F.lit(None).cast("long")))
