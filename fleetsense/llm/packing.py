"""Packing of tokenised documents into sequences of a fixed length.

Documents become pieces of at most one sequence each.  Pieces are packed best-fit decreasing:
longest first, each into the open sequence with the least room that still takes it.  A segment
tree over the remaining capacities finds that sequence in logarithmic time.
"""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetsense.llm.arrow_rows import map_rows
from fleetsense.llm.stage_tables import stage_table
from fleetsense.llm.token_cache import TokenCache
from fleetsense.session import shared_work_root

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
GROUP_PIECES = 16_384


class OpenSequences:
    """Open sequences by remaining capacity, with a segment tree of how many each range holds."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.waiting: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, sequence: int, room: int) -> None:
        self.waiting[room].append(sequence)
        self._add(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """The open sequence with the least room of at least ``need``, and that room."""
        node = self.width + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.width:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.width
        self._add(room, -1)
        return self.waiting[room].pop(), room

    def _add(self, room: int, n: int) -> None:
        node = self.width + room
        while node:
            self.count[node] += n
            node >>= 1


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """``(sequence, offset)`` of every length, sequences numbered from 0."""
    places: list[tuple[int, int]] = [(0, 0)] * len(lengths)
    open_sequences = OpenSequences(capacity)
    used = 0
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = open_sequences.take_tightest(lengths[i])
        if found is None:
            sequence, room = used, capacity
            used += 1
        else:
            sequence, room = found
        places[i] = (sequence, capacity - room)
        if room > lengths[i]:
            open_sequences.put(sequence, room - lengths[i])
    return places


def tokenised_pieces(documents: DataFrame, capacity: int, tokenizer_dir: str) -> DataFrame:
    """Per piece: ``doc_id, piece, start, length, ids_crc32``; a null text counts as empty.

    A document is its token ids and an end id; only longer ones are cut.
    """
    path = os.path.join(tokenizer_dir, VOCABULARY)
    end = END_ID.to_bytes(4, "little")

    def make():
        cache = stage_table(("tokens", path), lambda: TokenCache(path))

        def cut(row: tuple):
            ids = cache.encode(row[1] or "") + end
            for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[start:start + 4 * capacity]
                yield row[0], piece, start // 4, len(part) // 4, zlib.crc32(part)
        return cut

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(documents.select("doc_id", "text"), make,
                    f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def pack_documents(documents: DataFrame, capacity: int = 4096, tokenizer_dir: str | None = None,
                   group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece with its ``sequence_id`` and its ``offset`` there.  Pieces are
    dealt evenly into groups of about ``group_pieces``, each packed on its own: at most a few
    sequences per group stay partly empty, and no task holds more than one group.  Null ids,
    repeated rows and repeated ids are packed as documents of their own; an empty table gives
    no rows.  Other columns are ignored.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    shared_work_root(documents.sparkSession)
    pieces = tokenised_pieces(documents, capacity, tokenizer_dir).checkpoint()
    groups = max(1, -(-pieces.count() // group_pieces))
    kind = pieces.schema["doc_id"].dataType.simpleString()

    def pack(group: pa.Table) -> pa.Table:
        # One order whatever order the rows arrived in, so a repeated task packs alike.
        group = group.sort_by([(c, "descending") for c in ("length", "doc_id", "piece", "ids_crc32")])
        places = best_fit_decreasing(group["length"].to_pylist(), capacity)
        base = group["_group"][0].as_py() << 32
        return (group.drop_columns("_group")
                .append_column("sequence_id", pa.array([base + sequence for sequence, _ in places], pa.int64()))
                .append_column("offset", pa.array([offset for _, offset in places], pa.int64())))

    # Rows that are alike in every column would all hash to one group; the piece's place in
    # its stored partition deals them out too, and stays the same when a task is repeated.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)).cast("int"))
    return dealt.groupBy("_group").applyInArrow(
        pack, f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
