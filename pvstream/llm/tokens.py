"""Token ids of whole texts under a byte-level BPE vocabulary."""

from __future__ import annotations

import os
import re
from pathlib import Path
from struct import pack

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

#: The characters that the vocabulary's split pattern takes as white space.
SPACE = "\t-\r \x85\xa0  -     　"
#: Word endings that form tokens of their own, whatever word stands before them.
MARKS = frozenset(".,;:!?")
#: Words whose ids a process keeps at most, and the first ones, mostly common, that it keeps between tasks.
KEPT_WORDS, COMMON_WORDS = 500_000, 250_000


def vocabulary_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (by default the one that ``TOKENIZER_DIR`` names)."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / name).read_text(encoding="utf-8")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as they are and the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(0x100 + k) for k, b in enumerate(hidden)}


class TokenEncoder:
    """Encodes texts as little-endian 32-bit ids, equal to ``Tokenizer.encode`` without special tokens.

    White space starts a new token, so a text can be cut at single spaces and line
    ends and each distinct word be tokenised once.  A text with longer runs of white
    space is encoded whole.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        if self.tokenizer.normalizer is not None or not isinstance(self.tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel):
            raise ValueError("the vocabulary must be byte-level BPE without a normaliser")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = _byte_letters()
        self.space = self.letters[0x20]
        self.starts_with_space = re.compile(f"\n?+(?:[{SPACE}]|$)").match
        self.line_end = self._whole("\n")
        self.marks = {mark: self._whole(mark) for mark in MARKS}
        vocabulary_ids = self.tokenizer.get_vocab()
        #: Whether an id stands for a token that begins with a space.
        self.leads = np.zeros(max(vocabulary_ids.values()) + 1, bool)
        self.leads[[i for token, i in vocabulary_ids.items() if token.startswith(self.space)]] = True
        self.known: dict[str, bytes] = {}
        self.first: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters_only(self, word: str, before: str) -> bytes:
        """The ids of a word of letters with ``before``, a space or nothing, in front of it."""
        letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
        found = self.tokenizer.model.tokenize(before + letters)
        return pack(f"<{len(found)}I", *[t.id for t in found])

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of words that follow a space or start a line; those with digits or signs are tokenised together."""
        mixed = []
        for word in words:
            start, body, before = (self.line_end, word[1:], "") if word[0] == "\n" else (b"", word, self.space)
            if body.isalpha():
                self.known[word] = start + self._letters_only(body, before)
            elif body[-1] in MARKS and body[:-1].isalpha():
                self.known[word] = (self.known.get(word[:-1]) or start + self._letters_only(body[:-1], before)) + self.marks[body[-1]]
            elif start:
                self.known[word] = self._whole(word)
            else:
                mixed.append(word)
        if mixed:
            text = " " + " ".join(mixed)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
            cuts = [*(4 * np.flatnonzero(self.leads[ids])).tolist(), 4 * len(ids)]
            data = ids.tobytes()
            self.known.update(zip(mixed, (data[a:b] for a, b in zip(cuts, cuts[1:], strict=False)), strict=True))

    def encode(self, text: str) -> bytes:
        """The ids of ``text``."""
        first, *words = text.replace("\n", " \n").split(" ")
        new = set(words).difference(self.known)
        if not first or (new and self._uncut(text, new)):
            return self._whole(text)
        if new and len(self.known) > KEPT_WORDS:
            self.known = dict(self.first)
            new = set(words).difference(self.known)
        self._learn(new)
        if not self.first and len(self.known) > COMMON_WORDS:
            self.first = dict(self.known)
        return self._whole(first) + b"".join(map(self.known.__getitem__, words))

    def rest(self) -> None:
        """Forget all but the common words; called at the end of a task, as idle processes keep their memory."""
        self.known = dict(self.first or self.known)

    def _uncut(self, text: str, new: set[str]) -> bool:
        """Whether a text must be encoded whole; words that a known text held never force that."""
        return "" in new or any(map(self.starts_with_space, new)) or any(s in text for s in self.special)


_encoders: dict[int, TokenEncoder] = {}


def encoder(vocabulary: str) -> TokenEncoder:
    """The process's encoder for ``vocabulary``, which keeps the words it has met between tasks."""
    key = hash(vocabulary)
    if key not in _encoders:
        _encoders[key] = TokenEncoder(vocabulary)
    return _encoders[key]
