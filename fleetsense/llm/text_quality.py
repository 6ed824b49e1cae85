"""Quality classifier: perplexity under a language model of trusted text.

The model is an interpolated modified Kneser-Ney model over the bytes of the text, which needs
no vocabulary and serves every language.  Counts of all n-grams are gathered over the corpus,
from trusted documents only, and joined order by order into probabilities.  Documents are then
scored by a sharded join: every block of text sends each shard the n-grams it needs scored, with
the documents they stand in, and gets back partial sums.  A document is rejected when its
perplexity lies above the limit of its language, taken from quantiles of trusted documents.

A text that says one thing over and over can have the perplexity of prose, as every word of it is
ordinary.  The same counts tell how often a document repeats its own n-grams, which has its limit
from the same quantiles.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetsense.functions.sizing import broadcast_if_small
from fleetsense.llm.stage_tables import release_other_stages
from fleetsense.session import shared_work_root

ORDER = 4
BLOCK_BYTES = 1 << 20
BLOCK_PIECES = 1 << 16
SHARDS = 16
GROUP_BLOCKS = 128
# The mean of a short text scatters: its limit is higher by this over the root of its bytes.
DOUBT = 2.0
# Prose has nearly all its variety of n-grams by this many bytes; repetition is measured against that, so that a long
# text, which must use its n-grams again, does not count as repetitive.
VARIED_BYTES = 1000
# So many trusted ids are sent to every task; more are joined in a shuffle.
MAX_SENT_IDS = 1_000_000
MAX_HELD_GRAMS = 1_000_000


def _blocks(batches, columns: int):
    """Blocks of ``(values of the first columns, text pieces)`` of bounded size.

    A long text is cut into pieces; each but the first repeats the bytes before it, so that every
    byte is seen once with its whole context.
    """
    release_other_stages()
    held, size = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for *values, text in zip(*(c.to_pylist() for c in batch.slice(start, 256).columns)):
                data = bytes(ORDER - 1) + (text or "").encode("utf-8", "surrogatepass")
                for at in range(ORDER - 1, max(len(data), ORDER), BLOCK_BYTES):
                    piece = data[at - ORDER + 1:at + BLOCK_BYTES]
                    if held and (size + len(piece) > BLOCK_BYTES or len(held) == BLOCK_PIECES):
                        yield held
                        held, size = [], 0
                    held.append((*values[:columns], piece))
                    size += len(piece)
    if held:
        yield held


def _occurrences(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram occurrence: the n-gram as a number, and the piece it stands in."""
    data = np.frombuffer(b"".join(pieces), np.uint8)
    lengths = np.array([len(p) for p in pieces])
    n = len(data) - ORDER + 1
    grams = np.zeros(n, np.uint32)
    for i in range(ORDER):
        grams <<= np.uint32(8)
        grams |= data[i:i + n]
    # Positions that run over into the next piece stand for nothing.
    whole = np.ones(len(data), bool)
    for back in range(1, ORDER):
        whole[np.cumsum(lengths) - back] = False
    whole = whole[:n]
    return grams[whole], np.repeat(np.arange(len(pieces), dtype=np.uint16), lengths - ORDER + 1)


def gram_counts(documents: DataFrame) -> DataFrame:
    """``gram`` and its count in trusted text, for every n-gram of any document.

    ``documents`` has ``trusted`` and ``text``.
    """
    def count(batches):
        grams, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

        def batch():
            return pa.RecordBatch.from_arrays([pa.array(grams.astype(np.int64)), pa.array(counts)], names=["gram", "n"])

        for block in _blocks(batches, 1):
            found, piece = _occurrences([data for _, data in block])
            good = np.array([bool(t) for t, _ in block])[piece]
            kinds = np.unique(found[~good])
            trusted, n = np.unique(found[good], return_counts=True)
            parts = np.concatenate([counts, np.zeros(len(kinds), np.int64), n])
            grams, at = np.unique(np.concatenate([grams, kinds, trusted]), return_inverse=True)
            counts = np.bincount(at, weights=parts, minlength=len(grams)).astype(np.int64)
            if len(grams) > MAX_HELD_GRAMS:
                yield batch()
                grams, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        yield batch()

    return (documents.select("trusted", "text").mapInArrow(count, "gram bigint, n bigint")
            .groupBy("gram").agg(F.sum("n").alias("n")))


def _discounts(counts: DataFrame) -> Column:
    """Modified Kneser-Ney discount of a count ``n``, from how many n-grams occur one to four times."""
    row = counts.agg(*(F.count(F.when(F.col("n") == i, 1)).alias(f"n{i}") for i in range(1, 5))).first()
    n = [max(1, row[f"n{i}"]) for i in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    d = [min(i - 0.05, max(0.05, i - (i + 1) * y * n[i] / n[i - 1])) for i in (1, 2, 3)]
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, d[0]).when(F.col("n") == 2, d[1]).otherwise(d[2])


def kneser_ney(counts: DataFrame) -> DataFrame:
    """``gram`` and ``logp``, its natural log-probability given the bytes before its last.

    Lower orders count in how many contexts an n-gram continues, as the method asks.
    """
    levels = [counts]
    for length in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND((1 << 8 * length) - 1)
        levels.append(levels[-1].groupBy(suffix.alias("gram")).agg(F.sum((F.col("n") > 0).cast("bigint")).alias("n")).checkpoint())
    lower = None
    for length, level in zip(range(1, ORDER + 1), reversed(levels)):
        discount = _discounts(level)
        context = F.shiftrightunsigned("gram", 8)
        level = level.withColumn("context", context).withColumn("cut", discount)
        # Of the context: all that follows it, and the mass its discounts free.
        totals = level.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("freed"))
        level = level.join(totals, "context").withColumn("suffix", F.col("gram").bitwiseAND((1 << 8 * (length - 1)) - 1))
        level = level.withColumn("below", F.lit(1 / 256)) if lower is None else level.join(lower, "suffix")
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("cut") + F.col("freed") * F.col("below")) / F.col("total")).otherwise(F.col("below"))
        lower = level.select(F.col("gram").alias("suffix"), p.alias("below"))
    return lower.select(F.col("suffix").alias("gram"), F.log("below").alias("logp"))


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays byte plane by byte plane, so that the mostly empty high bytes vanish."""
    planes = [np.ascontiguousarray(a.view(np.uint8).reshape(len(a), a.itemsize).T).tobytes() for a in arrays]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _unpack(data: bytes, shapes: list[tuple[int, type]]) -> list[np.ndarray]:
    data, out, at = zstandard.ZstdDecompressor().decompress(data), [], 0
    for n, kind in shapes:
        width = np.dtype(kind).itemsize
        plane = np.frombuffer(data, np.uint8, n * width, at).reshape(width, n)
        out.append(np.ascontiguousarray(plane.T).view(kind).reshape(n))
        at += n * width
    return out


def document_scores(documents: DataFrame, model: DataFrame, groups: int) -> DataFrame:
    """``key``, ``nll`` (summed negative log-probability), ``repeats`` and ``n`` (bytes) of every document.

    ``repeats`` sums, over all n-grams, the logarithm of how often the document holds each.
    ``documents`` has ``key`` and ``text``; rows with one key are summed.
    """
    def post(batches):
        for block in _blocks(batches, 1):
            grams, piece = _occurrences([data for _, data in block])
            # Sorted in place, since this is the largest array a worker holds.
            pairs = grams.astype(np.uint64)
            pairs <<= np.uint64(16)
            pairs |= piece
            pairs.sort()
            starts = np.flatnonzero(np.diff(pairs, prepend=~pairs[:1])).astype(np.uint32)
            counts = np.diff(starts, append=np.uint32(len(pairs)))
            pairs = pairs[starts]
            grams, piece = (pairs >> np.uint64(16)).astype(np.uint32), pairs.astype(np.uint16)
            del pairs, starts
            # A block is known by its first document: the same after a task is repeated.
            keys = np.array([key for key, _ in block], np.int64)
            name = int(keys[0] ^ np.int64(len(keys)))
            rows = []
            for shard in range(SHARDS):
                mine = grams % np.uint32(SHARDS) == shard
                kinds, first = np.unique(grams[mine], return_index=True)
                size = int(mine.sum())
                runs = np.diff(np.append(first, size)).astype(np.uint32)
                steps = np.diff(kinds, prepend=np.uint32(0))
                # Within an n-gram the pieces ascend, so their steps are small; sums wrap around.
                rows.append((shard, name, len(kinds), size, _pack(steps, runs, np.diff(piece[mine], prepend=np.uint16(0)), counts[mine]), keys.tobytes()))
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary()))],
                names=["shard", "block", "kinds", "pairs", "data", "keys"])

    posted = (documents.select("key", "text")
              .mapInArrow(post, "shard int, block bigint, kinds bigint, pairs bigint, data binary, keys binary")
              .withColumn("part", F.pmod(F.xxhash64("block"), F.lit(groups)).cast("int")))
    shards = model.select("gram", "logp", F.pmod("gram", F.lit(SHARDS)).cast("int").alias("shard"),
                          F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part"))

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        order = np.argsort(right["gram"].to_numpy())
        known, logp = right["gram"].to_numpy()[order], right["logp"].to_numpy()[order]
        keys, sums, repeats, sizes = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)], [np.zeros(0, np.int64)]
        for row in left.select(["kinds", "pairs", "data", "keys"]).to_batches(max_chunksize=16):
            for kinds, pairs, data, own in zip(*(c.to_pylist() for c in row.columns)):
                steps, runs, piece, counts = _unpack(data, [(kinds, np.uint32), (kinds, np.uint32), (pairs, np.uint16), (pairs, np.uint32)])
                own = np.frombuffer(own, np.int64)
                piece = np.cumsum(piece, dtype=np.uint16)
                value = logp[np.searchsorted(known, np.cumsum(steps.astype(np.int64)))]
                weights = np.repeat(value, runs) * counts
                keys.append(own)
                sums.append(-np.bincount(piece, weights=weights, minlength=len(own)))
                repeats.append(np.bincount(piece, weights=counts * np.log(counts), minlength=len(own)))
                sizes.append(np.bincount(piece, weights=counts, minlength=len(own)).astype(np.int64))
        keys, at = np.unique(np.concatenate(keys), return_inverse=True)
        return pa.table({"key": keys, "nll": np.bincount(at, weights=np.concatenate(sums), minlength=len(keys)),
                         "repeats": np.bincount(at, weights=np.concatenate(repeats), minlength=len(keys)),
                         "n": np.bincount(at, weights=np.concatenate(sizes), minlength=len(keys)).astype(np.int64)})

    return (posted.groupBy("shard", "part").cogroup(shards.groupBy("shard", "part"))
            .applyInArrow(score, "key bigint, nll double, repeats double, n bigint")
            .groupBy("key").agg(*(F.sum(c).alias(c) for c in ("nll", "repeats", "n"))))


def _row_key() -> Column:
    """Equal for rows with the same id and text, which score alike."""
    return F.xxhash64("doc_id", "text")


def classify_quality(documents: DataFrame, labels: DataFrame, quantile: float = 0.95, spread: float = 3.0) -> DataFrame:
    """``doc_id``, ``lang``, ``perplexity`` per byte, ``repetition``, the limits of both and ``keep`` for every document.

    ``repetition`` runs from 0, as many different n-grams as prose, to 1, one n-gram throughout.

    Trusted documents are all those labelled of good quality and not toxic.  A language's limits lie ``spread`` times as far above the trusted median as the given quantile
    does, that of perplexity on a log scale and higher still for short texts, whose means scatter; a
    language without trusted text takes those of all trusted text.
    Empty and null texts have no perplexity and are kept, as is everything if no text is trusted.
    Null and repeated ids are scored by their own text.  One row per input row; other columns are
    ignored.
    """
    return _classified(documents, labels, quantile, spread).drop("_key")


def _classified(documents: DataFrame, labels: DataFrame, quantile: float, spread: float) -> DataFrame:
    shared_work_root(documents.sparkSession)
    trusted = (labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
               .withColumn("trusted", F.lit(True)))
    keyed = documents.select("doc_id", "lang", "text", _row_key().alias("key"))
    marked = keyed.join(broadcast_if_small(trusted, MAX_SENT_IDS), "doc_id", "left")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // (GROUP_BLOCKS * BLOCK_BYTES)
    model = kneser_ney(gram_counts(marked).checkpoint()).checkpoint()
    entropy = F.log("n") - F.col("repeats") / F.col("n")
    repetition = F.when(F.col("n") > 1, F.greatest(F.lit(0.0), 1 - entropy / F.log(F.least("n", F.lit(VARIED_BYTES))))).otherwise(0.0)
    scores = (document_scores(keyed, model, groups).where("n > 0")
              .select("key", (F.col("nll") / F.col("n")).alias("score"), repetition.alias("repetition"), "n"))
    rows = marked.select("doc_id", "lang", "trusted", "key").join(scores, "key", "left").checkpoint()
    known = rows.where("trusted and score is not null")

    def limit(column: str) -> Column:
        middle, high = (F.percentile_approx(column, q, 10_000) for q in (0.5, quantile))
        return middle + spread * (high - middle)

    limits = F.struct(limit("score").alias("score"), limit("repetition").alias("repetition"))
    # One row per language.
    by_language = known.groupBy("lang").agg(limits.alias("limits"))
    overall = known.agg(limits.alias("overall"))
    kept = (F.col("score") <= F.col("limit")) & (F.col("repetition") <= F.col("limits.repetition"))
    return (rows.join(by_language, rows["lang"].eqNullSafe(by_language["lang"]), "left").drop(by_language["lang"])
            .join(F.broadcast(overall), how="cross")
            .withColumn("limits", F.coalesce("limits", "overall"))
            .withColumn("limit", F.col("limits.score") + DOUBT / F.sqrt("n"))
            .select("doc_id", "lang", F.exp("score").alias("perplexity"), F.exp("limit").alias("limit"), "repetition",
                    F.col("limits.repetition").alias("repetition_limit"), F.coalesce(kept, F.lit(True)).alias("keep"), F.col("key").alias("_key")))


def keep_good_documents(documents: DataFrame, labels: DataFrame, quantile: float = 0.95, spread: float = 3.0) -> DataFrame:
    """``documents`` without those that the classifier rejects; all columns stay as they are."""
    rejected = _classified(documents, labels, quantile, spread).where("not keep").select("_key").distinct()
    return documents.join(rejected, _row_key() == rejected["_key"], "left_anti")
