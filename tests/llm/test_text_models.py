"""The numeric parts of the corpus operators, against plain versions of the same rule."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest

from pvstream.llm.class_lm import exchange_clusters
from pvstream.llm.common import local_components
from pvstream.llm.language import ByteNetwork, windows
from pvstream.llm.mixing import fit_budget, source_targets
from pvstream.llm.ngram_join import shingles, trie_join
from pvstream.llm.packing import OpenBins
from pvstream.llm.personal_data import KINDS, pattern_spans, spans_text
from pvstream.llm.quality import repeated_words, text_counts
from pvstream.llm.span_tagger import SpanTagger


def test_trie_join_equals_all_pairs():
    draw = random.Random(1)
    base = [" ".join(f"w{draw.randrange(40)}" for _ in range(60)) for _ in range(6)]
    texts = []
    for k in range(48):
        words = base[k % 6].split()
        for _ in range(k // 6):
            words[draw.randrange(len(words))] = f"x{draw.randrange(9)}"
        texts.append(" ".join(words[: draw.choice([60, 60, 57])]))
    sets = [shingles(t.encode(), 3) for t in [*texts, "one", "one", "two words"]]
    for percent in (50, 80, 90, 100):
        a, b = trie_join(sets, np.arange(len(sets)), np.arange(len(sets)), percent)
        found = {(x, y) for x, y in zip(a.tolist(), b.tolist(), strict=True) if x < y}
        expected = set()
        for x, y in itertools.combinations(range(len(sets)), 2):
            both = len(np.intersect1d(sets[x], sets[y]))
            if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                expected.add((x, y))
        assert found == expected
        assert percent == 100 or expected


def test_shingles_of_short_texts():
    assert len(shingles(b"", 3)) == len(shingles(b" \n", 3)) == 0
    assert len(shingles(b"a b", 3)) == 1
    assert np.array_equal(shingles(b"A b", 3), shingles(b"a  b", 3))
    assert len(shingles(b"a b a b a b", 2)) == 2


def test_local_components():
    labels = local_components(6, np.array([5, 3, 1]), np.array([3, 1, 4]))
    assert labels.tolist() == [0, 1, 2, 1, 1, 1]


def test_open_bins_take_the_tightest_fit_and_close_the_fullest():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (7, 5)] == [(0, 0), (1, 0)]
    assert bins.place(3) == (0, 7)
    assert bins.place(4) == (1, 5)
    assert bins.place(6) == (2, 0)
    assert bins.place(8) == (3, 0), "the bin with one free place closes"
    assert bins.place(1) == (3, 8)


def test_budget_is_met_exactly_where_it_can_be():
    take = fit_budget({7: 3, 5: 2, 11: 1}, 23)
    assert sum(size * n for size, n in take.items()) == 23
    assert fit_budget({10: 2}, 15) == {10: 1}
    assert fit_budget({}, 4) == {}
    draw = random.Random(3)
    for _ in range(50):
        counts = {draw.randrange(1, 60): draw.randrange(1, 9) for _ in range(12)}
        budget = draw.randrange(sum(s * n for s, n in counts.items()) + 1)
        take = fit_budget(counts, budget)
        reachable = {0}
        for size, n in counts.items():
            reachable = {r + size * k for r in reachable for k in range(n + 1)}
        got = sum(size * n for size, n in take.items())
        assert all(0 <= take[s] <= counts[s] for s in take)
        assert got <= budget and max(r for r in reachable if r <= budget) - got <= 2 + budget // 100


def test_capped_targets_are_shared_again():
    assert source_targets([10, 100, 100], [5, 2, 1], 3) == pytest.approx([30, 120, 60])
    assert source_targets([0, 0], [5, 2], 3) == [0, 0]


def test_exchange_separates_words_with_different_neighbours():
    pairs = np.zeros((8, 8))
    for a, b in itertools.product(range(4), range(4, 8)):
        pairs[a, b] = pairs[b, a] = 10
    pairs[0, 5] += 1
    label = exchange_clusters(pairs, 2)
    assert len(set(label[:4])) == len(set(label[4:])) == 1
    assert label[0] != label[7]


def test_text_counts():
    text = "Ab c# d\n\nAb c# d\n ab é"
    assert text_counts(text.encode()) == (8, 13, 2, 1, 6, 2, 3)
    assert repeated_words(b"a b c x a b c".split()) == 6
    assert repeated_words(b"a a a a".split()) == 4
    assert repeated_words([]) == 0


def test_patterns_drop_matches_of_the_wrong_form():
    # Made-up addresses and numbers.
    text = "x.y@mail.example.com 10.0.0.300 1.2.3.4 4111 1111 1111 1111, +1 (017) 555-7713 é a@b@c.de +12"
    assert spans_text(pattern_spans(text)) == "email:0:20,ip:32:39,phone:61:78,email:83:89"
    assert spans_text(pattern_spans("é 4111-1111-1111-1111.")) == "card:2:21"
    assert pattern_spans("1" * 100_000) == []


def test_tagger_gradients_match_differences():
    tagger, draw = SpanTagger(KINDS[:2]), np.random.default_rng(0)
    texts, tags = draw.integers(0, 16, (3, 7)).astype(np.uint8), draw.integers(0, 3, (3, 7)).astype(np.uint8)
    tagger.values = [v.astype(np.float64) for v in tagger.values]

    def loss() -> float:
        scores = tagger._emissions(tagger._run(texts, keep=False)[0]).transpose(0, 2, 1)
        moves, rows, total = tagger.values[3], range(3), 0.0
        paths = list(itertools.product(range(3), repeat=7))
        for r in rows:
            value = [sum(scores[t, r, p[t]] for t in range(7)) + sum(moves[a, b] for a, b in itertools.pairwise(p)) for p in paths]
            total += np.log(np.exp(value).sum()) - value[paths.index(tuple(tags[r].tolist()))]
        return total / 3

    for values, gradient in zip(tagger.values, tagger.step(texts, tags), strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), values.shape)
        values[at] += 0.01
        above = loss()
        values[at] -= 0.02
        assert (above - loss()) / 0.02 == pytest.approx(gradient[at], rel=0.01)
        values[at] += 0.01


def test_byte_network_learns_two_alphabets():
    draw = random.Random(2)
    texts = ["".join(draw.choices("abcd e" if k % 2 else "wxyz e", k=200)).encode() for k in range(120)]
    rows, owner = windows(texts)
    network = ByteNetwork.new(["l", "r"])
    network.train(rows[owner < 100], owner[owner < 100] % 2, epochs=12)
    held = owner >= 100
    assert (network.chances(rows[held]).argmax(1) == owner[held] % 2).mean() > 0.95


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_encoder_equals_the_tokenizer():
    from pvstream.llm.tokens import TokenEncoder, vocabulary_file

    encoder, draw = TokenEncoder(vocabulary_file()), random.Random(1)
    parts = [" ", "  ", "\n", "a", "Z", "é", "don't", " 's", "23", ".", "\xa0", "\x1c", "\t", "語", "<|endoftext|>", "word", "　", "\r\n", "x.", "²"]
    for _ in range(5000):
        text = "".join(draw.choices(parts, k=draw.randrange(9)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
