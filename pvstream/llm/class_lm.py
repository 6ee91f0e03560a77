"""Class-based bigram language model: exchange clustering of words, and document scores."""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvstream.llm.common import lower_words, saved, slices, texts_of

#: Classes that words are assigned to.
CLASSES = 64
#: What the first classes are clustered from: the most frequent words, and groups of all others by their last two bytes.
SINGLE_WORDS, ENDINGS = 1024, 512
#: The most frequent words whose counts and classes every task holds; those of rarer words are joined.
SHARED_WORDS = 100_000
#: Occurrences of its own after which a word's neighbours count more than those of all words with its ending.
ENDING_WEIGHT = 5
#: Words that a task counts before it passes the counts on.
COUNTED = 300_000
#: Stands for the end of a document, and for what precedes its first word.
END = b""


def ending(word: bytes) -> int:
    """The group of rare words that a word belongs to."""
    return zlib.crc32(word[-2:]) % ENDINGS


class Places(dict):
    """Place of each known word; other words are placed by their ending after all known ones."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + ending(word)


def exchange_clusters(pairs: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Assign the items of a bigram matrix to classes.

    Items start out dealt by frequency.  Each in turn then moves to the class that
    gains most mutual information between neighbouring classes, until a sweep moves none.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    order = np.argsort(-(pairs.sum(0) + pairs.sum(1)), kind="stable")
    label = np.empty(len(pairs), np.int64)
    label[order] = np.arange(len(pairs)) % classes
    member = np.eye(classes)[label]
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for item in order:
            own, itself = label[item], pairs[item, item]
            after = np.bincount(label, pairs[item], classes)
            before = np.bincount(label, pairs[:, item], classes)
            after[own] -= itself
            before[own] -= itself
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= itself
            gain = (f(table + after) - f(table)).sum(1) + (f(table + before[:, None]) - f(table)).sum(0)
            d = np.diagonal(table)
            gain += f(d + after + before + itself) + f(d) - f(d + after) - f(d + before)
            for marginal, more in ((table.sum(1) + before, after.sum() + itself), (table.sum(0) + after, before.sum() + itself)):
                gain -= f(marginal + more) - f(marginal)
            best = int(gain.argmax())
            if gain[best] <= gain[own] + 1e-9:
                best = own
            moved += best != own
            label[item] = best
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
        if not moved:
            break
    return label


@dataclass
class ClassModel:
    """Every word's count and class as a table, and what every task needs to score a text.

    ``places`` numbers the shared words, the end first; ``known`` and ``word_score``
    hold their counts and log10 chances within the class.  ``label`` holds their
    classes, then those of unseen words by ending.  ``class_size`` is the log10 weight
    of each class, and ``move_score`` the log10 chance of a class after another.
    """

    words: DataFrame
    tokens: int
    distinct: int
    places: dict[bytes, int]
    known: np.ndarray
    label: np.ndarray
    word_score: np.ndarray
    class_size: np.ndarray
    move_score: np.ndarray


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
        counts.clear()
        return out

    for batch in batches:
        for text in texts_of(batch):
            counts.update(lower_words(text))
            counts[END] += 1
            if len(counts) > COUNTED:
                yield flush()
    yield flush()


def _count_pairs(places: dict[bytes, int], item_of: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many, find = int(item_of.max()) + 1, Places(places).__getitem__
        total = np.zeros(many * many, np.int64)
        for batch in batches:
            for text in texts_of(batch):
                items = item_of[np.fromiter(map(find, [END, *lower_words(text), END]), np.int64)]
                np.add.at(total, items[:-1] * many + items[1:], 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    return run


def _count_neighbours(places: dict[bytes, int], class_of: np.ndarray):
    """How often each word stands before a word of each class (slots from 0) and after one (slots from ``CLASSES``).

    An occurrence of a word that is not shared gives one row for both of its
    neighbours, with the slot ``2 * CLASSES + before * CLASSES + after``.
    """

    def rows(words: pa.Array, slots: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([words, pa.array(slots, pa.int32()), pa.array(n, pa.int64())], ["word", "slot", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        many, find = len(places), Places(places).__getitem__
        total = np.zeros((many + 1) * 2 * CLASSES, np.int32)
        for batch in slices(batches):
            numbers: dict[bytes, int] = {}
            keys = []
            for text in texts_of(batch):
                words = [END, *lower_words(text), END]
                at = np.fromiter(map(find, words), np.int64, len(words))
                classes, shared = class_of[at], np.minimum(at, many) * 2 * CLASSES
                np.add.at(total, shared[:-1] + classes[1:], 1)
                np.add.at(total, shared[1:] + classes[:-1] + CLASSES, 1)
                found = np.flatnonzero(at >= many)
                own = np.array([numbers.setdefault(words[k], len(numbers)) for k in found.tolist()], np.int64)
                keys.append((own * CLASSES + classes[found - 1]) * CLASSES + classes[found + 1])
            if numbers:
                key, n = np.unique(np.concatenate(keys), return_counts=True)
                yield rows(pa.array(numbers, pa.binary()).take(pa.array(key // CLASSES**2)), key % CLASSES**2 + 2 * CLASSES, n)
        shared_words, total = pa.array(places, pa.binary()), total.reshape(-1, 2 * CLASSES)[:many]
        for low in range(0, many, 4096):
            word, slot = np.nonzero(total[low : low + 4096])
            yield rows(shared_words.take(pa.array(word + low)), slot, total[word + low, slot])

    return run


def _choose_classes(gain: np.ndarray, usual: np.ndarray):
    """Give each word the class that makes its neighbours' classes most likely.

    ``usual`` holds the gains from the neighbours of all words with an ending, which guide words with few of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = batch.column("seen")
            slots, table = pc.list_flatten(seen), np.zeros((batch.num_rows, 2 * CLASSES))
            word, slot, times = pc.list_parent_indices(seen).to_numpy(), slots.field("slot").to_numpy(), slots.field("n").to_numpy()
            both, one = slot >= 2 * CLASSES, slot < 2 * CLASSES
            table[word[one], slot[one]] = times[one]
            np.add.at(table, (word[both], slot[both] % CLASSES), times[both])
            np.add.at(table, (word[both], slot[both] // CLASSES - 2 + CLASSES), times[both])
            n, best = table[:, CLASSES:].sum(1).astype(np.int64), (table @ gain + usual[[ending(w) for w in batch.column("word").to_pylist()]]).argmax(1)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(n), pa.array(best, pa.int32())], ["word", "n", "class"])

    return run


def _move_scores(moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log10 chance of a class after another, smoothed by its usual chance, and the log10 of that."""
    usual = (moves.sum(0) + 0.5) / (moves.sum() + 0.5 * CLASSES)
    return np.log10((moves + 5 * usual) / (moves.sum(1, keepdims=True) + 5)), np.log10(usual)


def _classed_texts(docs: DataFrame, model: ClassModel) -> DataFrame:
    """Texts ``(id, text, learnt)`` as the classes of their words and the end, one byte each.

    Returns ``id``, ``learnt``, ``codes`` (for a word that is not shared ``CLASSES`` more than
    the class of its ending), ``classes`` of those words in turn (-1 if unseen),
    ``n_tokens``, ``n_known`` and ``counted``, the sum of log10 of the words'
    smoothed counts.
    """
    places, label, many = model.places, model.label, len(model.places)
    codes = np.append(label[:many], label[many:] + CLASSES).astype(np.uint8)
    weights = np.append(np.log10(model.known + 0.5), np.zeros(ENDINGS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, row, base = Places(places).__getitem__, 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            texts, sizes, sums, rest = [], [], [], []
            for text in texts_of(batch):
                tokens = [*lower_words(text), END]
                at = np.fromiter(map(find, tokens), np.int64, len(tokens))
                texts.append(codes[at].tobytes())
                sizes.append(len(tokens))
                sums.append(weights[at].sum())
                rest.append([tokens[k] for k in np.flatnonzero(at >= many).tolist()])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.arange(row, row + len(rest)) + base),
                    batch.column("id"),
                    batch.column("learnt"),
                    pa.array(texts, pa.binary()),
                    pa.array(sizes, pa.int64()),
                    pa.array(sums, pa.float64()),
                    pa.array(rest, pa.list_(pa.binary())),
                ],
                ["row", "id", "learnt", "codes", "n_tokens", "shared", "rare"],
            )
            row += len(rest)

    schema = f"row long, id {dict(docs.dtypes)['id']}, learnt boolean, codes binary, n_tokens long, shared double, rare array<binary>"
    read = saved(docs.mapInArrow(run, schema), "classed-texts")
    # No word here is among the most frequent ones, so none gathers many rows.
    rare = (
        read.select("row", F.posexplode("rare").alias("pos", "word"))
        .join(model.words, "word", "left")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", F.coalesce("class", F.lit(-1)).alias("class")))).getField("class").alias("classes"),
            F.count_if(F.col("n").isNull()).alias("n_unseen"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"),
        )
    )
    return read.drop("rare").join(rare, "row", "left").select(
        "id",
        "learnt",
        "codes",
        "classes",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("n_unseen", F.lit(0))).alias("n_known"),
        (F.col("shared") + F.coalesce("rare_sum", F.lit(0.0))).alias("counted"),
    )


def _whole_codes(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    """The classes of each text with the joined ones in their places."""
    joined = batch.column("classes")
    values, ends = pc.list_flatten(joined).to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(joined), 0).to_numpy())
    start = 0
    for codes, end in zip(batch.column("codes").to_pylist(), ends.tolist(), strict=True):
        classes = np.frombuffer(codes, np.uint8).astype(np.int64)
        if end > start:
            own, rare = values[start:end], np.flatnonzero(classes >= CLASSES)
            classes[rare] = np.where(own < 0, classes[rare] - CLASSES, own)
        yield classes
        start = end


def _count_moves(start: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            for classes in _whole_codes(batch):
                np.add.at(total, np.append(start, classes[:-1]) * CLASSES + classes, 1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    return run


def _matrix(pairs: DataFrame, size: int) -> np.ndarray:
    """Counts ``(pair, n)`` summed into a square matrix."""
    found = pairs.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size * size)
    out[found["pair"].to_numpy()] = found["n"].to_numpy()
    return out.reshape(size, size)


def _cluster_words(texts: DataFrame) -> ClassModel:
    """Count and cluster the words of ``texts``; ``move_score`` is still empty."""
    counts = saved(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("word")).first()
    by_count = [F.length("word") > 0, F.desc("n"), "word"]
    top = counts.orderBy(*by_count).limit(SHARED_WORDS).collect()
    words, known = [bytes(r["word"]) for r in top] or [END], np.array([r["n"] for r in top] or [0], np.float64)
    places = {word: k for k, word in enumerate(words)}

    single = min(SINGLE_WORDS, len(words))
    endings = np.array([ending(w) for w in words], np.int64)
    item_of = np.concatenate([np.arange(single), single + endings[single:], single + np.arange(ENDINGS)])
    pairs = _matrix(texts.mapInArrow(_count_pairs(places, item_of), "pair long, n long"), single + ENDINGS)
    item_class = exchange_clusters(pairs, CLASSES)

    member = np.eye(CLASSES)[item_class]
    follows, usual = _move_scores(member.T @ pairs @ member)
    seen = texts.mapInArrow(_count_neighbours(places, item_class[item_of]), "word binary, slot int, n long")
    gain = np.concatenate([follows.T, follows - usual])
    around = np.concatenate([pairs[single:] @ member, pairs[:, single:].T @ member], 1)
    by_ending = ENDING_WEIGHT * (around / np.maximum(pairs[single:].sum(1, keepdims=True), 1)) @ gain
    seen = seen.groupBy("word", "slot").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("slot", "n")).alias("seen"))
    classed = saved(seen.mapInArrow(_choose_classes(gain, by_ending), "word binary, n long, class int"), "word-classes")

    chosen = np.array([r["class"] for r in classed.orderBy(*by_count).limit(SHARED_WORDS).select("class").collect()] or [0], np.int64)
    label = np.concatenate([item_class[:single], chosen[single:], item_class[single:]])
    weight = np.zeros(CLASSES)
    for k, total, many in classed.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        weight[k] = total + 0.5 * many
    # The words that were exchanged one by one keep their classes.
    np.subtract.at(weight, chosen[:single], known[:single] + 0.5)
    np.add.at(weight, label[:single], known[:single] + 0.5)
    # One unseen word of each ending.
    np.add.at(weight, label[len(words) :], 0.5)
    class_size = np.log10(np.maximum(weight, 0.5))

    word_score = np.log10(known + 0.5) - class_size[label[: len(words)]]
    return ClassModel(classed, tokens, distinct, places, known, label, word_score, class_size, np.zeros((CLASSES, CLASSES)))


def _learn_moves(model: ClassModel, read: DataFrame) -> None:
    """Set the chances of a class after another from classed texts."""
    moves = read.select("codes", "classes").mapInArrow(_count_moves(int(model.label[0])), "pair long, n long")
    model.move_score, _ = _move_scores(_matrix(moves, CLASSES))


def train_class_model(docs: DataFrame, *, text_col: str = "text") -> ClassModel:
    """Count the words of all ``docs``, cluster them, and estimate a smoothed class bigram model.

    Words are runs of non-space bytes with A-Z lower-cased; each document ends
    with one more token.  Null texts count as empty.  First classes come from
    exchanging the most frequent words and groups of the others.  Every other
    word, however rare, then takes the class that its own neighbours in all
    ``docs`` make most likely; with few of them, those of words with the same
    ending count too.  The driver holds the ``SHARED_WORDS`` most
    frequent words and the bigrams of ``SINGLE_WORDS + ENDINGS`` items, whatever
    the size of the corpus.
    """
    docs = docs.select(F.lit(0).alias("id"), F.col(text_col).alias("text"), F.lit(True).alias("learnt"))
    model = _cluster_words(docs.select("text"))
    _learn_moves(model, _classed_texts(docs, model))
    return model


def _scores(read: DataFrame, model: ClassModel, id_col: str) -> DataFrame:
    """The scores of classed texts."""
    start, class_size, move_score = int(model.label[0]), model.class_size, model.move_score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [move_score[np.append(start, c[:-1]), c].sum() - class_size[c].sum() for c in _whole_codes(batch)]
            columns = [batch.column(c) for c in ("id", "n_tokens", "n_known", "counted")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sums, pa.float64())], ["id", "n_tokens", "n_known", "counted", "moved"])

    scored = read.mapInArrow(run, f"id {dict(read.dtypes)['id']}, n_tokens long, n_known long, counted double, moved double")
    whole = math.log10(model.tokens + 0.5 * (model.distinct + 1))
    score = F.col("counted") + F.col("moved")
    return scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "n_known",
        (F.col("counted") - F.col("n_tokens") * whole).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )


def score_texts(docs: DataFrame, model: ClassModel, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The log10 probability of each whole text under ``model``.

    Returns one row per input row: the id, ``n_tokens`` (words and the end),
    ``n_known`` (those seen in training), ``base_score`` (the same text under
    smoothed word counts alone), ``score`` and ``perplexity``.  Null and empty
    texts consist of the end alone.  Other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.lit(False).alias("learnt"))
    return _scores(_classed_texts(docs, model), model, id_col)


def train_and_score(docs: DataFrame, learnt: Column, *, id_col: str = "doc_id", text_col: str = "text") -> tuple[ClassModel, DataFrame]:
    """``train_class_model`` on the rows where ``learnt`` holds, and ``score_texts`` of all rows.

    Equal to calling the two in turn, but words are turned into classes once.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt"))
    model = _cluster_words(docs.where("learnt").select("text"))
    read = saved(_classed_texts(docs, model), "classes-of-texts")
    _learn_moves(model, read.where("learnt"))
    return model, _scores(read, model, id_col)
