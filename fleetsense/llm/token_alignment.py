"""How the tokens of two tokenizers line up in the same text.

Both tokenizers cut a text into tokens that cover its bytes.  Where a token of each ends at the
same byte, the text can be cut for both.  The alignment looks for such a shared cut near the middle
of a stretch by bisection, then aligns the two halves in the same way; a stretch without a shared
cut inside is one group of tokens.  No token of either tokenizer reaches across the start of a space or
line, or from a word into the mark that follows it.  Those are shared cuts from the outset, and a stretch
between two of them that was met before is not aligned again.

Two tokens are linked where their bytes overlap.  How many documents link a pair of ids is summed
over the whole corpus: every block of documents sends each of its pairs once, with the number
of its documents that hold it, and gets the totals of its own pairs back.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from fleetsense.llm.stage_tables import load_tokenizer, stage_table
from fleetsense.session import shared_work_root

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MARK = "▁"
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
OTHERS = r"!-@\[-`{-~"
# White space with the letters after it, up to a mark or digit; else with all that follows it.  Tokens may join
# other characters to a carriage return or a control character, so a unit goes on behind those.
UNITS = re.compile(rf"\s*[{LETTERS}]+(?=[{OTHERS}])|\s*\S+(?:[^\S \n]\s*\S*)*|\s+")
MAX_KEPT_UNIT = 64
MAX_ENTRIES = 400_000
MAX_PAIRS = 2_000_000
# Links between documents and id pairs that one block holds; a longer document is a block of its own.
BLOCK_LINKS = 1_000_000
BLOCK_BYTES = 32 << 20
FLUSH_ROWS = 4096


def shared_cuts(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """Groups of two cuttings of the same bytes, as the numbers of tokens up to each group's end.

    ``ends_a`` and ``ends_b`` are the ascending offsets where tokens end; their last ones are equal.
    """
    if len(ends_a) == 1 or len(ends_b) == 1:
        return [(len(ends_a), len(ends_b))]
    found: list[tuple[int, int]] = []
    open_parts = [(0, len(ends_a), 0, len(ends_b))] if ends_a else []
    while open_parts:
        a0, a1, b0, b1 = open_parts.pop()
        middle = (a0 + a1 - 1) // 2
        for step in range(a1 - a0):
            # Middle, then one after it, one before it, and so on; the stretch's own end is no inner cut.
            i = middle + (step + 1 >> 1 if step & 1 else -(step >> 1))
            if not a0 <= i < a1 - 1:
                continue
            j = bisect_left(ends_b, ends_a[i], b0, b1 - 1)
            if j < b1 - 1 and ends_b[j] == ends_a[i]:
                open_parts += (i + 1, a1, j + 1, b1), (a0, i + 1, b0, j + 1)
                break
        else:
            found.append((a1, b1))
    return found


def overlaps(ends_a: list[int], ends_b: list[int]) -> list[tuple[int, int]]:
    """All pairs of tokens, by number, whose bytes overlap."""
    i = j = 0
    found = []
    while i < len(ends_a):
        found.append((i, j))
        a, b = ends_a[i], ends_b[j]
        i, j = i + (a <= b), j + (b <= a)
    return found


@lru_cache(maxsize=2)
def _tokenizers(byte_path: str, piece_path: str) -> tuple:
    """Both tokenizers with the number of bytes that each of their ids stands for."""
    import sentencepiece

    coarse = load_tokenizer(byte_path)
    coarse.encode_special_tokens = True
    # A character of a byte-level token is a byte.
    tokens = coarse.get_vocab(with_added_tokens=False)
    sizes_a = [0] * (max(tokens.values()) + 1)
    for token, i in tokens.items():
        sizes_a[i] = len(token)
    pieces = sentencepiece.SentencePieceProcessor(model_file=piece_path)
    names = {i: pieces.id_to_piece(i) for i in range(pieces.vocab_size()) if not (pieces.is_control(i) or pieces.is_unknown(i))}
    in_bytes = {i for i in names if pieces.is_byte(i)}
    if sum(len(token) == 1 for token in tokens) < 256 or len(in_bytes) < 256:
        raise ValueError("both tokenizers must be able to spell any byte")
    crossing = re.compile(rf"[^{MARK}]{MARK}|\n|[{LETTERS}][{OTHERS}]")
    if any(crossing.search(name) for i, name in names.items() if i not in in_bytes):
        raise ValueError("the model has pieces that reach from one unit into the next")
    sizes_b = [1 if i in in_bytes else len(names.get(i, "").replace(MARK, " ").encode()) for i in range(pieces.vocab_size())]
    return coarse, sizes_a, pieces, sizes_b


class TokenAligner:
    """Aligned tokens of whole texts, with the units met so far."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.coarse, self.sizes_a, self.pieces, self.sizes_b = _tokenizers(byte_path, piece_path)
        self.forget()

    def forget(self) -> None:
        """Drop all units and the numbers of id pairs."""
        self.numbers: dict[tuple[int, int], int] = {}
        self.entries: dict[str, int] = {}
        # Of each entry: its groups as text, or None if the tokens do not spell it; the numbers of its linked
        # pairs; how many tokens of either kind and groups it has, three numbers in a row.
        self.units: list[str] = []
        self.groups: list[bytes | None] = []
        self.links: list[bytes] = []
        self.counts = array("q")

    def trim(self) -> None:
        """Keep the units met first, which hold the frequent ones."""
        for unit in self.units[MAX_ENTRIES:]:
            self.entries.pop(unit, None)
        del self.units[MAX_ENTRIES:], self.groups[MAX_ENTRIES:], self.links[MAX_ENTRIES:], self.counts[3 * MAX_ENTRIES:]
        if len(self.numbers) > MAX_PAIRS:
            self.forget()

    def _add(self, unit: str, ids_a: list[int], ids_b: list[int]) -> None:
        self.entries[unit] = len(self.groups)
        self.units.append(unit)
        if MARK in unit:  # to the model it is a space; all other characters are spelled exactly
            self.groups.append(None)
            self.links.append(b"")
            self.counts.extend((0, 0, 0))
            return
        ends_a = list(accumulate([self.sizes_a[i] for i in ids_a]))
        ends_b = list(accumulate([self.sizes_b[i] for i in ids_b]))
        cuts = shared_cuts(ends_a, ends_b)
        texts, a0, b0 = [], 0, 0
        for a1, b1 in cuts:
            texts.append(f"{str(ids_a[a0:a1])[1:-1]}|{str(ids_b[b0:b1])[1:-1]}")
            a0, b0 = a1, b1
        number = self.numbers
        linked = [number.setdefault((ids_a[i], ids_b[j]), len(number)) for i, j in overlaps(ends_a, ends_b)]
        self.groups.append(";".join(texts).replace(" ", "").encode())
        self.links.append(array("i", linked).tobytes())
        self.counts.extend((len(ids_a), len(ids_b), len(cuts)))

    def learn(self, new: list[str]) -> None:
        for start in range(0, len(new), 4096):
            part = new[start:start + 4096]
            found_a = self.coarse.encode_batch_fast(part, add_special_tokens=False)
            # The model puts a space before every text.  Nothing joins it to a line feed, so both can be taken off again.
            found_b = self.pieces.encode(["\n" + u for u in part], num_threads=1)
            for unit, a, b in zip(part, found_a, found_b):
                self._add(unit, a.ids, b[2:])

    def align(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Groups as text, ``[tokens of A, tokens of B, groups]`` and the pair number of every link.

        All are empty or zero for an empty text, and where the tokens do not spell a space and the text.
        """
        units = UNITS.findall(" " + text) if text else []
        entries = self.entries
        if new := {u for u in units if u not in entries}:
            self.learn(list(new))
        at = list(map(entries.__getitem__, units))
        groups = list(map(self.groups.__getitem__, at))
        links = np.frombuffer(b"".join(map(self.links.__getitem__, at)), "<i4")
        counts = np.frombuffer(self.counts, np.int64).reshape(-1, 3)[at].sum(axis=0) if at else np.zeros(3, np.int64)
        for unit in new:
            if len(unit) > MAX_KEPT_UNIT:
                i = entries.pop(unit)
                self.units[i], self.groups[i], self.links[i] = "", b"", b""
        if not groups or None in groups:
            return b"", np.zeros(3, np.int64), np.zeros(0, "<i4")
        return b";".join(groups), counts, links

    def pairs(self) -> np.ndarray:
        """The id pair of every number."""
        return np.array(list(self.numbers), np.int32).reshape(-1, 2)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(arrays).astype(np.int32)))


def align_documents(documents: DataFrame, digest: bool = False, tokenizer_dir: str | None = None,
                    block_links: int = BLOCK_LINKS) -> DataFrame:
    """Aligned tokens of every document, with how common its links are in the whole corpus.

    Returns ``doc_id``; ``groups``, text such as ``5,6|9;7|2,3`` with the ids of both tokenizers group by
    group, or its SHA-256 with ``digest``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``,
    the links whose id pair is found in at least as many documents as any other pair of the same first
    id; and ``count_sum``, those numbers of documents summed over the links.

    Texts that are null, empty, or not spelled exactly by the tokens of both have empty groups and
    zeros.  One row per input row, repeated rows and null ids included; other columns are ignored.
    ``block_links`` bounds what a task holds at once and does not change the result.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_MODEL)
    shared_work_root(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, groups string, n_a bigint, n_b bigint, n_groups bigint, n_links bigint"
    # A block's documents name its id pairs by their place; its last row lists the pairs.
    schema = _parse_datatype_string(f"block string, {result}, places array<int>, times array<int>, "
                                    "a array<int>, b array<int>, documents array<int>")
    arrow_schema = to_arrow_schema(schema)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        aligner = stage_table(paths, lambda: TokenAligner(*paths))
        partition, number = TaskContext.get().partitionId(), 0
        rows, pairs, times, held, size = [], [], [], 0, 0

        def close() -> Iterator[pa.RecordBatch]:
            name = f"{partition}-{number}"
            used, places, documents_with = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
            stops = np.cumsum([0, *map(len, pairs)])
            for start in range(0, len(rows), FLUSH_ROWS):
                part = range(start, min(start + FLUSH_ROWS, len(rows)))
                columns = [pa.array([name] * len(part)),
                           *[pa.array(c, f.type) for c, f in zip(zip(*[rows[i] for i in part]), list(arrow_schema)[1:7])],
                           _lists([places[stops[i]:stops[i + 1]] for i in part]), _lists([times[i] for i in part])]
                missing = [pa.nulls(len(part), f.type) for f in list(arrow_schema)[9:]]
                yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns + missing, arrow_schema)], schema=arrow_schema)
            a, b = aligner.pairs()[used].T
            listed = [_lists([x]).cast(f.type) for x, f in zip((a, b, documents_with), list(arrow_schema)[9:])]
            yield pa.RecordBatch.from_arrays(
                [pa.array([name]), *[pa.nulls(1, f.type) for f in list(arrow_schema)[1:9]], *listed], schema=arrow_schema)

        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                ids, texts = (c.to_pylist() for c in batch.slice(start, 256).columns)
                for doc_id, text in zip(ids, texts):
                    groups, counts, links = aligner.align(text or "")
                    shown = hashlib.sha256(groups).hexdigest() if digest and groups else groups.decode()
                    distinct, n = np.unique(links, return_counts=True)
                    rows.append((doc_id, shown, *counts.tolist(), len(links)))
                    pairs.append(distinct)
                    times.append(n.astype(np.int32))
                    held, size = held + len(distinct), size + len(shown)
                    if held >= block_links or size >= BLOCK_BYTES:
                        yield from close()
                        rows, pairs, times, held, size, number = [], [], [], 0, 0, number + 1
                        if len(aligner.groups) > MAX_ENTRIES:
                            aligner.trim()
        if rows:
            yield from close()

    stored = documents.select("doc_id", "text").mapInArrow(blocks, schema).checkpoint()
    listed = stored.where("a is not null").select(F.col("block").alias("holder"), F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "p"))
    listed = listed.select("holder", "place", "p.a", "p.b", "p.documents")
    totals = listed.groupBy("a", "b").agg(F.sum("documents").alias("total"))
    # Frequent ids meet at most as many partners as the second vocabulary has.
    totals = totals.withColumn("best", F.col("total") == F.max("total").over(Window.partitionBy("a")))
    found = listed.join(totals, ["a", "b"]).select("holder", "place", "total", "best")
    out_schema = _parse_datatype_string(f"{result}, n_best bigint, count_sum bigint")

    def weigh(rows: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["place"].to_numpy())
        total, best = known["total"].to_numpy()[order], known["best"].to_numpy()[order]
        places, times = (pc.list_flatten(rows[c]).to_numpy() for c in ("places", "times"))
        stops = np.concatenate([[0], np.cumsum(pc.list_value_length(rows["places"]).to_numpy())])
        sums = [np.concatenate([[0], np.cumsum(times * weight[places])])[stops] for weight in (best, total)]
        out = rows.select(["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links"])
        for name, s in zip(("n_best", "count_sum"), sums):
            out = out.append_column(name, pa.array(np.diff(s).astype(np.int64)))
        return out

    return (stored.where("a is null").drop("a", "b", "documents").groupBy("block")
            .cogroup(found.groupBy("holder")).applyInArrow(weigh, out_schema))
