"""Spelling variants against a comparison of all words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

from pvstream.llm.spelling import count_words, near_words, spelling_variants


def _near(a, b):
    """Whether one insertion, deletion or replacement turns ``a`` into another word ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def _expected(counts):
    forms = {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if _near(word, other))
        usual = near and -near[0][0] >= 2 * n
        forms[word] = (near[0][1] if usual else None, n, len(near), -near[0][0] if usual else None)
    rows = []
    for word, (form, *rest) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.append((word, form, root, *rest))
    return sorted(rows, key=str)


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(4)
    counts = {"".join(draw.choices("aabéz", k=draw.randrange(4, 8))): draw.choice([2, 3, 4, 6, 9, 20, 45, 100]) for _ in range(700)}
    found = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    expected = _expected({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert sorted(map(tuple, found), key=str) == expected
    assert max(r[4] for r in expected) > 10 and any(r[1] != r[2] and r[1] for r in expected)


def test_repeated_letters_count_once(spark):
    words = spark.createDataFrame([("aaaaa", 1), ("aaaaaa", 1), ("aabaa", 1)], "word string, n long")
    assert {r["word"]: r["n_near"] for r in near_words(words).collect()} == {"aaaaa": 2, "aaaaaa": 1, "aabaa": 1}


def test_counted_words_with_and_without_slips(spark):
    """Made-up texts with nulls, repeated rows and characters around the counted ranges."""
    rows = [(k, f"Word{k} Straße ÀÉx×y÷z\nword café's ŸŒ x" * (k % 4), "own") for k in range(300)] + [(5, None, "own"), (None, "Only Word", "own"), (7, "twice", "own"), (7, "twice", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word string")
    plain, slipped = Counter(), Counter()
    for name, text, _ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            plain[word] += 1
            h = crc32(f"{'' if name is None else name}:{word}".encode())
            slipped[word[: h % len(word)] + word[h % len(word) + 1 :] if h % 97 == 0 else word] += 1
    del slipped[""]
    assert dict(map(tuple, count_words(docs).collect())) == plain
    assert dict(map(tuple, count_words(docs, slips=True).collect())) == slipped != plain
    assert spelling_variants(count_words(docs.where("false"))).count() == 0
