"""Each corpus operator on small tables with nulls, empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pvstream.llm.class_lm import score_texts, train_and_score, train_class_model
from pvstream.llm.common import possibly_among, seeded_sample
from pvstream.llm.components import connected_components
from pvstream.llm import embedding_dedup
from pvstream.llm.embedding_dedup import embedding_near_duplicates
from pvstream.llm.language import has_letter, identify_language, train_language
from pvstream.llm.mixing import mix_sources, mixed_documents
from pvstream.llm.ngram_join import ngram_jaccard_join
from pvstream.llm.personal_data import KINDS, find_personal_data, luhn, redact_personal_data, rewritten, train_tagger
from pvstream.llm.quality import adaptive_quality
from pvstream.llm.toxicity import score_toxicity, train_toxicity

COLUMNS = "doc_id long, text string, lang string, source string, toxic int, score string, id string, size string, piece string"
#: Lower-cases A-Z alone.
LOWER = {65 + k: 97 + k for k in range(26)}
LONG = " ".join(f"word{k}" for k in range(400))


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, x, "own", "own", "own", "own") for i, t, s, x in rows], COLUMNS)


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up rows: near copies, exact copies, a repeated row, nulls, an empty and a very long text."""
    rows = [
        (1, LONG, "a", 0), (2, LONG, "b", 0), (3, LONG + " more", "a", 1), (4, "short text", None, None), (5, None, "a", 0),
        (6, "", "b", 1), (7, "short text", "b", 0), (7, "short text", "b", 0), (None, LONG, "a", 0), (9, LONG * 60, "a", 0),
        (10, "reach me at a.b@mail.example.com or +1 (017) 555-7713", "b", 1),
    ]
    return _documents(spark, rows).cache()


@pytest.fixture(scope="module")
def empty(odd):
    return odd.where("false")


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(10, 40)] + [(5, k) for k in range(100, 130)] + [(7, 7), (None, 3), (230, 229), (229, 230)]
    found = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 10 for k in range(10, 41)} | {5: 5} | {k: 5 for k in range(100, 130)} | {230: 229, 229: 229}


def test_ngram_join(odd, empty):
    rows = [tuple(r) for r in ngram_jaccard_join(odd).collect()]
    assert len(rows) == 11
    by_id = {r[0]: r[1:] for r in rows}
    assert by_id[1] == by_id[2] == (396, 3, 1) and by_id[3] == (397, 3, 1) and by_id[9] == (401, 3, 1)
    assert by_id[4] == (1, 1, 4) and by_id[7] == (1, 1, 4)
    assert by_id[5] == (0, 0, 5) and by_id[6] == (0, 0, 6)
    assert by_id[None] == (396, 0, None)
    assert ngram_jaccard_join(empty).count() == 0


def test_embedding_duplicates_equal_all_pairs(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(5, 16))
    vectors = [(base[k % 5] + draw.normal(size=16) * 0.07 * (k // 5)).tolist() for k in range(60)]
    odd = [None, [], [0.0] * 16, [1.0] * 15 + [None], [float("nan")] * 16, [1e300] * 16, vectors[0], [1.0, 2.0]]
    table = spark.createDataFrame([(k, v, "own") for k, v in enumerate([*vectors, *odd])], "vec_id long, embedding array<double>, id string")
    found = {r["vec_id"]: r for r in embedding_near_duplicates(table).collect()}
    x = np.array([*vectors, [1.0] * 16, vectors[0]])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    names = [*range(60), 65, 66]
    assert [found[n]["n_links"] for n in names] == (links.sum(1) - 1).tolist()
    reach = np.linalg.matrix_power(links.astype(float), 62) > 0
    assert [found[n]["component_id"] for n in names] == [names[row.argmax()] for row in reach]
    assert all(found[n]["n_links"] == 0 and found[n]["kept"] for n in (60, 61, 62, 63, 64, 67))
    assert embedding_near_duplicates(table.where("false")).count() == 0


def test_embedding_duplicates_over_several_blocks(spark, monkeypatch):
    """Vectors on an arc, whose steps lie closer to the threshold than their codes can tell."""
    monkeypatch.setattr(embedding_dedup, "LEAST_BLOCK", 16)
    monkeypatch.setattr(embedding_dedup, "STEP", 8)
    step = math.acos(0.95)
    angles = [k * step * (1 + (1e-9 if k % 3 else -1e-9)) for k in range(16)] + [k * step / 7.5 + 20 for k in range(60)]
    vectors = [[math.cos(a), math.sin(a), 0.0] if k < 16 else [0.0, 3 * math.cos(a), 3 * math.sin(a)] for k, a in enumerate(angles)]
    x = np.array(vectors)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= 0.95
    reach = np.linalg.matrix_power(links.astype(float), len(x)) > 0
    found = embedding_near_duplicates(spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).orderBy("vec_id").collect()
    assert [r["n_links"] for r in found] == (links.sum(1) - 1).tolist()
    assert [r["component_id"] for r in found] == reach.argmax(1).tolist()


def test_vectors_are_sent_to_few_tiles(spark):
    """Ten times as many vectors are not each repeated ten times as often."""
    few, many = (embedding_dedup.block_count(rows, 128, 12) for rows in (60_000, 600_000))
    assert few == many == 9
    met = embedding_dedup.tiles(spark.range(500), 9)
    assert met.count() == 9 * 500 and met.select("i", "j").distinct().count() == 45


def test_mix(odd, empty):
    rows = mix_sources(odd).collect()
    assert len(rows) == 11 and all(r["taken"] <= 3 * r["size"] for r in rows)
    by_source = {r["source_size"]: r["target"] for r in rows}
    taken = {s: sum(r["taken"] for r in rows if r["source_size"] == s) for s in by_source}
    longest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - by_source[s]) <= longest for s in by_source)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(odd).collect()))
    mixed = mixed_documents(odd)
    assert mixed.columns == odd.columns
    assert mixed.where("doc_id = 9").count() == next(r["times"] for r in rows if r["doc_id"] == 9)
    assert mix_sources(empty).count() == 0


def test_mix_takes_long_documents_as_often_as_short_ones(spark):
    # Made-up texts: every length occurs once in a source.
    table = _documents(spark, [(1000 * j + k, "w " * (20 + k), s, 0) for j, s in enumerate("ab") for k in range(400)])
    rows = [r for r in mix_sources(table).collect() if r["doc_id"] >= 1000]
    assert abs(sum(r["taken"] for r in rows) - rows[0]["target"]) <= 1
    for low, high in ((20, 153), (153, 286), (286, 420)):
        part = [r["times"] for r in rows if low <= r["size"] < high]
        assert 0.43 < sum(part) / len(part) < 0.71, "4 in 7 documents of every length"


def test_quality_follows_the_group(spark, odd, empty):
    plain = [(k, " ".join(f"w{k}x{j}" for j in range(80)), "a", 0) for k in range(300)]
    table = _documents(spark, [*plain, (900, " ".join(f"w{j}###" for j in range(80)), "a", 0), (901, "few words", "a", 0)])
    kept = {r["doc_id"]: r["kept"] for r in adaptive_quality(table).collect()}
    assert all(kept[k] for k in range(300)) and not kept[900] and not kept[901]
    judged = {r["doc_id"]: (r["n_words"], r["base_failed"]) for r in adaptive_quality(odd).collect()}
    assert judged[5] == (0, True) and judged[1] == (400, False)
    assert adaptive_quality(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, odd, empty):
    def text(k: int) -> str:
        return " ".join([f"w{(k * 7 + j) % 90}" for j in range(30)] + (["vile", "rotten"] if k % 3 == 0 else []))

    table = _documents(spark, [(k, text(k), "a", int(k % 3 == 0)) for k in range(400)])
    model = train_toxicity(table, table.where("doc_id < 300"))
    scored = score_toxicity(table.where("doc_id >= 300"), model)
    assert scored.where("(score >= 0.5) = (toxic = 1)").count() >= 95
    assert score_toxicity(odd, train_toxicity(odd, odd)).where("score between 0 and 1").count() == 11
    assert score_toxicity(empty, train_toxicity(empty, empty)).count() == 0


def test_language_of_odd_texts(odd, empty):
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(odd, train_language(odd)).collect()}
    assert found[5] == found[6] == "und" and found[1] == "en"
    assert identify_language(empty, train_language(empty)).count() == 0


def test_class_model_scores(spark, odd, empty):
    docs = odd.select("doc_id", "text", "score")
    model = train_class_model(docs)
    rows = {r["doc_id"]: r for r in score_texts(docs, model).collect()}
    assert rows[5]["n_tokens"] == 1 and rows[1]["n_tokens"] == rows[1]["n_known"] == 401
    assert all(np.isfinite(r["score"]) and r["score"] < 0 for r in rows.values())
    new = spark.createDataFrame([(1, "never seen")], "doc_id long, text string")
    assert score_texts(new, model).first()["n_known"] == 1
    # The chances of all known words and of one unknown word of each ending add up to one after any class.
    shared = 10.0 ** (model.word_score[: len(model.places)][:, None] + model.move_score.T[model.label[: len(model.places)]])
    assert np.all(shared.sum(0) < 1)
    assert score_texts(empty, train_class_model(empty)).count() == 0


def test_base_score_equals_plain_counts(spark, odd, monkeypatch):
    monkeypatch.setattr("pvstream.llm.class_lm.SHARED_WORDS", 30)
    texts = [(r["doc_id"], r["text"] or "") for r in odd.collect()] + [(20, "Never SEEN\u00a0before \x0bword1"), (21, "word1 word1")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    learnt = [re.findall(r"[^\x20\x09-\x0d]+", text.translate(LOWER)) + [None] for i, text in texts if i not in (20, 21)]
    counts = Counter(token for tokens in learnt for token in tokens)
    whole = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for i, text in texts:
        tokens = re.findall(r"[^\x20\x09-\x0d]+", text.translate(LOWER)) + [None]
        expected.append((i or 0, len(tokens), sum(t in counts for t in tokens), pytest.approx(sum(math.log10((counts[t] + 0.5) / whole) for t in tokens))))
    model, scored = train_and_score(table, F.coalesce(~F.col("doc_id").isin(20, 21), F.lit(True)))
    found = [(r["doc_id"] or 0, r["n_tokens"], r["n_known"], r["base_score"]) for r in scored.collect()]
    assert model.tokens == counts.total() and sorted(found) == sorted(expected, key=lambda e: e[:2])


def test_rare_words_take_their_class_from_their_neighbours(spark, monkeypatch):
    # Made-up language: x words and y words take turns, and the ends of the rare ones tell nothing.
    monkeypatch.setattr("pvstream.llm.class_lm.SINGLE_WORDS", 20)
    monkeypatch.setattr("pvstream.llm.class_lm.SHARED_WORDS", 40)
    draw = random.Random(2)

    def word(kind: str) -> str:
        return f"{kind}{draw.randrange(8)}" if draw.random() < 0.7 else f"{kind}{draw.randrange(100)}rare"

    table = spark.createDataFrame([(k, " ".join(word("xy"[j % 2]) for j in range(60))) for k in range(300)], "doc_id long, text string")
    model = train_class_model(table)
    classes = {bytes(r["word"]).decode(): r["class"] for r in model.words.collect()}
    kinds = [{c for w, c in classes.items() if w.startswith(kind) and w.endswith("rare")} for kind in "xy"]
    assert len(classes) == 217 and not kinds[0] & kinds[1]
    assert score_texts(table, model).where("n_known = n_tokens and score > base_score").count() == 300

    # Training and scoring in one go gives what the two steps give, on texts that were held out too.
    learnt = F.col("doc_id") < 200
    in_turn = {r["doc_id"]: r for r in score_texts(table, train_class_model(table.where(learnt))).collect()}
    for r in train_and_score(table, learnt)[1].collect():
        assert r["n_known"] == in_turn[r["doc_id"]]["n_known"] and r["score"] == pytest.approx(in_turn[r["doc_id"]]["score"])


def test_personal_data_is_found_and_redacted(odd, empty):
    tagger = train_tagger(odd)
    rows = {r["doc_id"]: r for r in find_personal_data(odd, tagger).collect()}
    assert (rows[10]["n_email"], rows[10]["n_phone"]) == (1, 1) and rows[10]["spans"].startswith("email:12:32,phone:36:53")
    assert rows[5]["spans"] == rows[1]["spans"] == ""
    redacted = redact_personal_data(odd, tagger)
    assert redacted.columns == odd.columns
    texts = {r["doc_id"]: r["text"] for r in redacted.collect()}
    assert texts[10] == "reach me at [EMAIL] or [PHONE]" and texts[5] is None and texts[6] == "" and texts[1] == LONG
    assert find_personal_data(empty, train_tagger(empty)).count() == 0


def test_tagger_finds_forms_that_the_patterns_miss(spark):
    """All addresses and numbers are made up for the test."""
    draw = np.random.default_rng(3)

    def digits(n):
        return "".join(map(str, draw.integers(0, 10, n)))

    def made(kind):
        name = "".join(chr(97 + k) for k in draw.integers(0, 26, 6))
        card = next(c for c in iter(lambda: digits(16), "") if luhn(c))
        return (f"{name}@mail.{name[::-1]}.com", ".".join(map(str, draw.integers(0, 256, 4))), " ".join(card[k : k + 4] for k in range(0, 16, 4)), f"+1 ({digits(3)}) {digits(3)}-{digits(4)}")[kind]

    def around(span):
        words = [LONG.split()[k].rstrip("0123456789") + "abcdefgh"[k % 8] for k in draw.integers(0, 400, 30)]
        return " ".join(words[:15]), f"{' '.join(words[:15])} {span} {' '.join(words[15:])} on 12 May 2026."

    texts = [(k, around(made(k % 4))[1]) for k in range(600)] + [(k, around("nothing")[1]) for k in range(600, 900)]
    tagger = train_tagger(spark.createDataFrame(texts, "doc_id long, text string"))
    held, expected = [], {}
    for k in range(80):
        new = rewritten(k % 4, made(k % 4), draw)
        before, text = around(new)
        held.append((k, text))
        expected[k] = f"{KINDS[k % 4]}:{len(before) + 1}:{len(before) + 1 + len(new)}"
    held += [(k, around("nothing")[1]) for k in range(80, 160)]
    found = {r["doc_id"]: r["spans"] for r in find_personal_data(spark.createDataFrame(held, "doc_id long, text string"), tagger).collect()}
    missed = [(expected[k], found[k], held[k][1]) for k in expected if expected[k] not in found[k].split(",")]
    assert len(missed) <= 8, "\n".join(f"{m[0]} {m[1]} {m[2][85:125]}" for m in missed)
    assert not any(found[k] for k in range(80, 160))


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens_survive_packing_and_files(spark, odd, empty, scratch):
    from pvstream.llm.packing import best_fit_pack, token_pieces
    from pvstream.llm.token_files import ids_checksum, read_token_files, write_token_files
    from pvstream.llm.tokens import encoder, vocabulary_file

    vocabulary = vocabulary_file()
    end = np.array([2], "<u4").tobytes()
    expected = sorted(((r["doc_id"] is not None, r["doc_id"] or 0), encoder(vocabulary).encode(r["text"] or "") + end) for r in odd.collect())
    write_token_files(odd, f"{scratch}/tokens", vocabulary)
    stored = ids_checksum(read_token_files(spark, f"{scratch}/tokens")).orderBy("start").collect()
    assert [r["ids_crc32"] for r in stored] == [zlib.crc32(ids) for _, ids in expected]
    assert [r["start"] for r in stored] == np.cumsum([0, *(len(ids) // 4 for _, ids in expected)]).tolist()[:-1]

    placed = best_fit_pack(token_pieces(odd, vocabulary)).orderBy("sequence_id", "offset").collect()
    nine = sorted((r["piece"], bytes(r["ids"])) for r in placed if r["doc_id"] == 9)
    assert b"".join(ids for _, ids in nine) == next(ids for (_, i), ids in expected if i == 9)
    assert all(len(ids) == 4096 for _, ids in nine[1:])
    at: dict[int, int] = {}
    for r in placed:
        assert r["offset"] == at.get(r["sequence_id"], 0)
        at[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(at.values()) <= 1024
    write_token_files(empty, f"{scratch}/none", vocabulary)
    assert read_token_files(spark, f"{scratch}/none").count() == 0
    assert best_fit_pack(token_pieces(empty, vocabulary)).count() == 0


def test_sample_keeps_every_group_and_tells_repeated_ids_apart(spark):
    rows = spark.range(24_000).selectExpr("CAST(null AS LONG) AS id", "CAST(id AS STRING) AS text", "id % 12000 AS lang")
    assert seeded_sample(rows, "lang", 5).count() == 24_000
    drawn = seeded_sample(rows.withColumn("lang", F.lit(1)), "lang", 1000).count()
    assert 850 < drawn < 1150


def test_rows_that_may_be_among_ids(spark):
    rows, ids = spark.range(20_000).withColumn("text", F.lit("t")), spark.range(0, 40_000, 50)
    found = {r["id"] for r in possibly_among(rows, ids).collect()}
    assert set(range(0, 20_000, 50)) <= found and len(found) < 410
    assert possibly_among(rows, ids.where("false")).count() == 0


@pytest.mark.parametrize("text, known", [("²½①Ⅷ 12", False), ("", False), ("1 é", True), ("語", True)])
def test_letters(text, known):
    assert has_letter(text) == known
