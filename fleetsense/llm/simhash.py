"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints that differ in at most two of 64 bits differ in at most one bit in one of their
two halves.  Each half is therefore indexed 32 times, each time with another bit left out: two
fingerprints to be linked meet under at least one such key.  Keys that two fingerprints share
are checked directly.  Where more meet, pairs are not listed; each of them is filed under every
value within one bit of it instead.  All that meet there are within two bits of each other, so
linking them to the smallest one loses nothing and the work stays in proportion to the rows.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.llm.arrow_rows import map_rows
from fleetsense.llm.components import connected_components
from fleetsense.session import shared_work_root

SEED = 42
MAX_BITS = 2


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Unsigned 64-bit SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased and words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    stops = np.cumsum(lengths)
    starts = (stops - lengths).tolist()
    stops = (stops - 1)[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, np.int64)
    for i in range(0, len(stops), 1 << 16):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[i:i + (1 << 16)], stops[i:i + (1 << 16)])], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(stops), bitorder="little").view("<u8")[0])


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most two bits apart.

    ``fingerprints`` has one distinct long ``fp`` per row.
    """
    # Key: the place of the left-out bit, then the half that holds it without that bit.
    keyed = (fingerprints.select("fp", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place"))
             .select("fp", F.expr(
                 "shiftleft(cast(place as bigint), 32) | "
                 "(shiftrightunsigned(fp, if(place < 32, 0, 32)) & 4294967295 & ~shiftleft(1L, place % 32))").alias("key")))
    shared = (keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b"))
              .where("n > 1").checkpoint())
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS
    pairs = shared.where("n = 2").where(near).select("a", "b")
    crowded = keyed.join(shared.where("n > 2").select("key"), "key", "left_semi").select("fp").distinct()
    around = crowded.select("fp", F.explode(F.sequence(F.lit(0), F.lit(64))).alias("place")).select(
        "fp", F.expr("if(place = 64, fp, fp ^ shiftleft(1L, place))").alias("centre"))
    stars = around.select(F.min("fp").over(Window.partitionBy("centre")).alias("a"), F.col("fp").alias("b")).where("a != b")
    return pairs.union(stars).distinct()


def simhash_components(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` of every document.

    The component is the smallest ``doc_id`` reachable over links of at most two differing bits,
    the document's own included.  A null text counts as empty; all empty texts are one group.
    Null ids are kept and never name a component unless it has no other id.  One row per input
    row, repeated rows included; other columns are ignored.
    """
    shared_work_root(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def make():
        def row_fingerprint(row: tuple):
            value = fingerprint(row[1] or "", shingle_words)
            yield row[0], value - ((value >> 63) << 64)
        return row_fingerprint

    rows = map_rows(documents.select("doc_id", "text"), make, f"doc_id {kind}, fp bigint").checkpoint()
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(fingerprint_links(first.select("fp")))
    # Fingerprints without a link are their own component and need no further step.
    linked = (first.join(roots.select(F.col("node").alias("fp"), "root"), "fp", "left")
              .select("fp", F.coalesce("root", "fp").alias("root"), "first_id"))
    names = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = linked.join(names, "root").select("fp", "component_id")
    return rows.join(components, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of every near-duplicate group, the one with the smallest id.

    Rows that share an id are told apart by their text; of fully repeated rows one stays.
    """
    key = F.struct(F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    groups = simhash_components(documents.select(key.alias("doc_id"), "text"))
    first = groups.where("doc_id = component_id").select(F.xxhash64("doc_id").alias("_key")).distinct()
    kept = documents.select(F.struct("*").alias("row"), F.xxhash64(key).alias("_key")).join(first, "_key")
    again = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    return kept.withColumn("_again", again).where("_again = 1").select("row.*")
