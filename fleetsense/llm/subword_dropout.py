"""Byte-pair encoding with merge dropout, from a SentencePiece model, and its exact inverse.

Encoding keeps an agenda of candidate merges, best score first.  A candidate is skipped with
the given probability, decided by a hash of document and occurrence, so every occurrence of a
word is cut anew, and alike whenever a task is repeated.  Any result decodes to the original text.

Which merges an occurrence skips is drawn first, as gaps between them.  A worker keeps what came
of a word for each choice of skipped merges, so only choices not met before are computed.
"""

from __future__ import annotations

import heapq
import os
import re
import struct
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

MODEL = "piece_bpe_32k.model"
MARK = "▁"
# Stands for a mark that the text itself holds; a lone surrogate, which no valid text has.
LITERAL_MARK = "\ud800"
MASK = (1 << 64) - 1
MAX_ENTRIES = 1_000_000
# Longer units are computed at every occurrence, in one go.
MAX_KEPT_UNIT = 40
# No piece joins letters to other characters, or anything to a space that follows it.
UNITS = re.compile(r" *[^\W\d_²]+| *(?:[\d_²]|[^\w ])+| +")


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64's finaliser."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _gaps(keys: np.ndarray, dropout: float) -> np.ndarray:
    """Merges taken before the next skipped one, for every key."""
    if dropout >= 1:
        return np.zeros(len(keys), np.int64)
    draw = ((_mix(keys) >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)
    return np.minimum(np.log(draw) / np.log1p(-dropout), 1 << 40).astype(np.int64)


class SubwordModel:
    """Pieces, scores and byte pieces of a model file."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
        self.bytes = [i for i in range(len(pieces)) if model.is_byte(i)]
        special = {i for i in range(len(pieces)) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special}
        self.rank = {p: -model.get_score(i) for p, i in self.ids.items()}
        self.surface = [p.replace(MARK, " ").encode() for p in pieces]
        for value, i in enumerate(self.bytes):
            self.surface[i] = bytes([value])
        for i in special.difference(self.bytes):
            self.surface[i] = b""
        self.forget()

    def forget(self) -> None:
        # An entry is a unit with its skipped merges: its ids and how many merges came up.
        self.whole: dict[str, int] = {}
        self.skipping: dict[tuple[int, int], int] = {}
        self.results: list[bytes] = []
        self.merges = array("q")
        self.origins: list[tuple[int, int] | str] = []

    def merge(self, unit: str, skipped: Iterator[int]) -> tuple[bytes, int]:
        """Packed ids of one unit, a run of spaces with what follows it, and how many merges came up.

        ``skipped`` has the numbers of the merges to skip, ascending.
        """
        # A mark in the text itself is no space: it stays a symbol without a piece.
        symbols: list[str | None] = list(unit.replace(MARK, LITERAL_MARK).replace(" ", MARK))
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank, push, pop = self.rank, heapq.heappush, heapq.heappop
        skip, n_merges = next(skipped, -1), 0
        pairs = [a + b for a, b in zip(symbols, symbols[1:])]
        agenda = [(rank[p], i, i + 1, p) for i, p in enumerate(pairs) if p in rank]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, joined = pop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != joined:
                continue
            n_merges += 1
            if n_merges - 1 == skip:
                skip = next(skipped, -1)
                continue
            symbols[left], symbols[right] = joined, None
            right = after[left] = after[right]
            if right < n:
                before[right] = left
                longer = joined + symbols[right]
                if longer in rank:
                    push(agenda, (rank[longer], left, right, longer))
            right, left = left, before[left]
            if left >= 0:
                longer = symbols[left] + joined
                if longer in rank:
                    push(agenda, (rank[longer], left, right, longer))
        ids = []
        for s in symbols:
            if s in self.ids:
                ids.append(self.ids[s])
            elif s is not None:
                ids.extend(self.bytes[b] for b in s.replace(LITERAL_MARK, MARK).encode("utf-8", "surrogatepass"))
        return struct.pack(f"<{len(ids)}i", *ids), n_merges

    def _entry(self, origin: tuple[int, int] | str) -> int:
        """Number of a new entry: a unit, or an entry with one more merge skipped."""
        skipped, unit = [], origin
        while not isinstance(unit, str):
            skipped.append(unit[1])
            unit = self.origins[unit[0]]
        ids, n_merges = self.merge(unit, reversed(skipped))
        self.results.append(ids)
        self.merges.append(n_merges)
        self.origins.append(origin)
        return len(self.results) - 1

    def _long_unit(self, unit: str, dropout: float, key: int) -> bytes:
        def skipped():
            at, base = -1, 0
            while True:
                for gap in _gaps(np.uint64(key) + np.arange(base, base + 256, dtype=np.uint64), dropout).tolist():
                    at += 1 + gap
                    yield at
                base += 256
        return self.merge(unit, skipped() if dropout > 0 else iter(()))[0]

    def encode(self, text: str, dropout: float = 0.0, key: int = 0) -> bytes:
        """Little-endian 32-bit ids; an empty text has none.  Every occurrence of a word draws anew from ``key``."""
        if not text:
            return b""
        if len(self.results) > MAX_ENTRIES:
            self.forget()
        units = UNITS.findall(" " + text)
        keys = _mix(np.uint64(key & MASK) + np.arange(len(units), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        long_units = {i: self._long_unit(u, dropout, int(keys[i])) for i, u in enumerate(units) if len(u) > MAX_KEPT_UNIT}
        for i in long_units:
            units[i] = ""
        whole = self.whole
        for unit in set(units).difference(whole):
            whole[unit] = self._entry(unit)
        entries = np.fromiter(map(whole.__getitem__, units), np.int64, len(units))
        if dropout > 0:
            self._skip(entries, keys, dropout)
        pieces = list(map(self.results.__getitem__, entries.tolist()))
        for i, ids in long_units.items():
            pieces[i] = ids
        return b"".join(pieces)

    def _skip(self, entries: np.ndarray, keys: np.ndarray, dropout: float) -> None:
        """Replace every entry by the one that skips the merges its key draws."""
        at, last = np.arange(len(entries)), np.full(len(entries), -1)
        while len(at):
            keys = keys + np.uint64(0xD1B54A32D192ED03)
            last = last + 1 + _gaps(keys, dropout)
            n_merges = np.fromiter(map(self.merges.__getitem__, entries[at].tolist()), np.int64, len(at))
            more = last < n_merges
            at, last, keys = at[more], last[more], keys[more]
            origins = list(zip(entries[at].tolist(), last.tolist()))
            for origin in set(origins).difference(self.skipping):
                self.skipping[origin] = self._entry(origin)
            entries[at] = np.fromiter(map(self.skipping.__getitem__, origins), np.int64, len(at))

    def decode(self, ids: bytes) -> str:
        """The text that ``encode`` was given."""
        surface = self.surface
        return b"".join([surface[i] for i in np.frombuffer(ids, "<i4").tolist()])[1:].decode("utf-8", "surrogatepass")


_models: dict[str, SubwordModel] = {}


def subword_model(path: str) -> SubwordModel:
    if path not in _models:
        _models[path] = SubwordModel(path)
    return _models[path]


def encode_documents(documents: DataFrame, dropout: float = 0.1, seed: int = 1,
                     tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` (array of int), ``n_ids`` and ``decoded_crc32`` of every document.

    ``decoded_crc32`` is the checksum of the text that the ids decode to, for comparison with the
    source.  A null text has null ids; an empty one has none.  One row per input row; other
    columns are ignored.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = _parse_datatype_string(f"doc_id {kind}, ids array<int>, n_ids int, decoded_crc32 bigint")
    arrow_schema = to_arrow_schema(schema)

    def encode(batches):
        model = subword_model(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                packed, checks = [], []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    if text is None:
                        packed.append(None)
                        checks.append(None)
                        continue
                    packed.append(model.encode(text, dropout, xxhash.xxh64_intdigest(str(doc_id), seed=seed & MASK)))
                    checks.append(zlib.crc32(model.decode(packed[-1]).encode("utf-8", "surrogatepass")))
                lengths = [None if p is None else len(p) // 4 for p in packed]
                offsets = np.cumsum([0] + [n or 0 for n in lengths]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(p for p in packed if p), "<i4"))
                missing = pa.array([p is None for p in packed])
                ids = pa.ListArray.from_arrays(pa.array(offsets), values, type=arrow_schema.field("ids").type, mask=missing)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), ids, pa.array(lengths, pa.int32()), pa.array(checks, pa.int64())], schema=arrow_schema)

    return documents.select("doc_id", "text").mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` of encoded documents; null ids give a null text."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL)
    kind = encoded.schema["doc_id"].dataType.simpleString()

    def decode(batches):
        model = subword_model(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 128):
                part = batch.slice(start, 128)
                texts = [None if ids is None else model.decode(np.array(ids, "<i4").tobytes())
                         for ids in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, text string")
