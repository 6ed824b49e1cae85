"""Token ids of whole texts with a vocabulary file of the ``tokenizers`` library.

The vocabulary drops white space and never joins tokens across it, so the ids of a text are
the ids of its white-space separated chunks in a row.  Each chunk is encoded once per task
and kept as packed bytes; a text is then a join of table entries.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from fleetsense.llm.stage_tables import load_tokenizer

# Words of basic Latin and Latin-1 letters with an optional comma or full stop: their lower
# case and their split into letters and punctuation are the same in every Unicode library.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([,.]?)")
# Python splits at these control characters, the vocabulary's pattern does not.
SEPARATORS = re.compile("[\x1c-\x1f]")
MAX_ENTRIES = 500_000
MAX_WORDS = 250_000


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple:
    """The tokenizer of a vocabulary file and which of its ids end a word; a worker keeps it between tasks."""
    tokenizer = load_tokenizer(path)
    vocabulary = tokenizer.get_vocab()
    ends = np.zeros(max(vocabulary.values()) + 1, bool)
    for token, i in vocabulary.items():
        ends[i] = token.endswith("</w>")
    return tokenizer, ends


def _keep_first(table: dict, most: int) -> None:
    """Halve a table that has outgrown ``most`` entries; those met first hold the frequent ones."""
    if len(table) > most:
        for key in list(table)[most // 2:]:
            del table[key]


class TokenCache:
    """Little-endian unsigned 32-bit ids of texts as bytes.

    Keep one for all tasks of a stage (see :mod:`fleetsense.llm.stage_tables`): the words of one part of
    the corpus are those of the next.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer, self.ends = _vocabulary(path)
        self.words: dict[str, bytes] = {}
        self.chunks: dict[str, bytes] = {}

    def _pack(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4").tobytes() for x in found]

    def _learn_words(self, words: list[str]) -> None:
        """Lower-case letter words: each ends at its only end-of-word token."""
        for start in range(0, len(words), 2000):
            part = words[start:start + 2000]
            ids = np.frombuffer(self._pack([" ".join(part)])[0], "<u4")
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) != len(part):
                raise ValueError("the vocabulary does not mark the end of every word")
            begin = 0
            for word, stop in zip(part, stops.tolist()):
                self.words[word] = ids[begin:stop].tobytes()
                begin = stop

    def _learn(self, chunks: set[str]) -> None:
        plain, other = [], []
        for chunk in chunks:
            if (m := PLAIN.fullmatch(chunk)):
                plain.append((chunk, m[1].lower(), m[2]))
            else:
                other.append(chunk)
        wanted = {word for _, word, _ in plain}
        wanted.update(mark for _, _, mark in plain if mark)
        marks = [w for w in (",", ".") if w in wanted and w not in self.words]
        self.words.update(zip(marks, self._pack(marks) if marks else ()))
        self._learn_words([w for w in wanted if w not in self.words])
        for chunk, word, mark in plain:
            self.chunks[chunk] = self.words[word] + self.words[mark] if mark else self.words[word]
        if other:
            self.chunks.update(zip(other, self._pack(other)))

    def encode(self, text: str) -> bytes:
        if SEPARATORS.search(text):
            return self._pack([text])[0]
        if "<|" not in text:
            # The vocabulary is lower case.  Texts of Latin-1 letters alone have only one lower case.
            try:
                text.encode("latin-1")
                text = text.lower()
            except UnicodeEncodeError:
                pass
        chunks = text.split()
        try:
            return b"".join(map(self.chunks.__getitem__, chunks))
        except KeyError:
            _keep_first(self.chunks, MAX_ENTRIES)
            _keep_first(self.words, MAX_WORDS)
            self._learn(set(chunks).difference(self.chunks))
            return b"".join(map(self.chunks.__getitem__, chunks))
