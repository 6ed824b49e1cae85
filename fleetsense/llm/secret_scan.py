"""Secrets in text: known formats, and strings that a battery of randomness tests finds random.

Known formats are assignments to a secret's name, cloud access keys and long hexadecimal
strings.  Any other long run of key characters is tested as a possible secret.  Its encoding is
inferred from its characters; three tests then ask whether it could be a uniform draw from that
alphabet: chi-squared over classes of symbols, runs above and below the median, and serial
correlation.  Their combined score is turned into a p-value against the scores that ordinary
words and numbers of similar length reach in the same corpus, and the Benjamini-Hochberg rule,
applied within each length class, bounds the share of false discoveries.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetsense.llm.arrow_rows import map_rows
from fleetsense.session import shared_work_root

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile("[0-9a-f]{24,}")
KEY_RUN = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
# What a run that mixes both kinds of separators may hold.
BASE64_PART = re.compile("[A-Za-z0-9+/]{20,}={0,2}")
BASE64URL_PART = re.compile("[A-Za-z0-9_-]{20,}={0,2}")
KIND_ORDER = {"assign": 0, "access": 1, "hex": 2, "random": 3}

# Alphabets by inferred encoding, narrowest first, in the order their symbols stand for values.
ALPHABETS = {
    "digits": "0123456789",
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
VALUES = {name: {c: i for i, c in enumerate(symbols)} for name, symbols in ALPHABETS.items()}
# Place of every ASCII code in an alphabet, for whole arrays.
PLACES = {name: np.array([values.get(chr(c), 0) for c in range(128)]) for name, values in VALUES.items()}
SCORE_BINS = 200
# Reference strings scored at once, and texts (by number and length) whose strings are scored together.
SCORED_STRINGS = 4096
HELD_TEXTS, HELD_LENGTH = 256, 1 << 19
# Letters of ordinary English, in parts of a thousand.
LETTER_SHARES = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (
    127, 91, 82, 75, 70, 67, 63, 61, 60, 43, 40, 28, 28, 24, 24, 22, 20, 20, 19, 15, 10, 8, 2, 2, 1, 1)))


def infer_encoding(text: str) -> str | None:
    """The narrowest alphabet that holds every character."""
    used = set(text.rstrip("="))
    return next((name for name, values in VALUES.items() if used <= values.keys()), None)


def _erfc(x: np.ndarray) -> np.ndarray:
    return np.fromiter(map(math.erfc, x.tolist()), float, len(x))


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _chi_squared_tail(x: float, freedom: int) -> float:
    """Wilson-Hilferty approximation of the upper tail."""
    if x <= 0:
        return 1.0
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((x / freedom) ** (1 / 3) - (1 - spread)) / math.sqrt(2 * spread))


def uniformity(values: list[int], size: int) -> float:
    """p-value of chi-squared over equal classes of symbols, about five expected in each."""
    classes = max(2, min(size, len(values) // 5))
    expected = [0.0] * classes
    for v in range(size):
        expected[v * classes // size] += len(values) / size
    seen = [0] * classes
    for v in values:
        seen[v * classes // size] += 1
    return _chi_squared_tail(sum((s - e) ** 2 / e for s, e in zip(seen, expected)), classes - 1)


def symbol_variety(values: list[int], size: int) -> float:
    """p-value of chi-squared over single symbols, by its normal approximation."""
    n = len(values)
    counts: dict[int, int] = {}
    for v in values:
        counts[v] = counts.get(v, 0) + 1
    statistic = sum(c * c for c in counts.values()) * size / n - n
    return _normal_tail(max(0.0, (statistic - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)))


def runs(values: list[int], size: int) -> float:
    """p-value of the Wald-Wolfowitz test on values in the upper and lower half."""
    upper = [2 * v >= size for v in values]
    a = sum(upper)
    b = len(upper) - a
    n = a + b
    if not a or not b:
        return 2.0 ** (1 - n)
    mean = 2 * a * b / n + 1
    variance = (mean - 1) * (mean - 2) / (n - 1)
    seen = 1 + sum(x != y for x, y in zip(upper, upper[1:]))
    return _normal_tail((seen - mean) / math.sqrt(variance)) if variance > 0 else 1.0


def serial_correlation(values: list[int], size: int) -> float:
    """p-value of the correlation between neighbours."""
    n = len(values)
    mean = sum(values) / n
    spread = sum((v - mean) ** 2 for v in values)
    if not spread:
        return 2.0 ** (1 - n)
    r = sum((x - mean) * (y - mean) for x, y in zip(values, values[1:])) / spread
    return _normal_tail((r + 1 / n) * math.sqrt(n))


def randomness(text: str) -> float:
    """Fisher's combination of the battery, from 0 (not random) to 1; numbers score 0."""
    encoding = infer_encoding(text)
    if encoding is None or encoding == "digits":
        return 0.0
    size = len(ALPHABETS[encoding])
    values = [VALUES[encoding][c] for c in text.rstrip("=")]
    tests = (uniformity, symbol_variety, runs, serial_correlation)
    half = -sum(math.log(max(1e-300, test(values, size))) for test in tests)
    # Upper tail of chi-squared with an even number of degrees of freedom.
    term = total = 1.0
    for k in range(1, len(tests)):
        term *= half / k
        total += term
    return math.exp(-half) * total


def base_spans(text: str) -> list[tuple[int, str, int]]:
    """``(start, kind, end)`` of the known formats, by start, then kind."""
    found = []
    if "=" in text or ":" in text:
        found = [(m.start(), "assign", m.end()) for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), "access", m.end()) for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), "hex", m.end()) for m in HEX_STRING.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KIND_ORDER[s[1]]))


def _spans_text(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


# Shortest strings of each length class; a class is tested against references of that length.
LENGTH_CLASSES = (20, 28, 40, 64)


def length_class(n: int) -> int:
    return sum(n >= low for low in LENGTH_CLASSES) - 1


def score_bin(score: float) -> int:
    """Scores on a logarithmic scale, ten bins a decade; the most random ones come highest."""
    return SCORE_BINS - min(SCORE_BINS, int(-10 * math.log10(max(score, 1e-300))))


def letter_scores(letters: np.ndarray) -> np.ndarray:
    """``randomness`` of every row of a matrix of ASCII letters, all rows at once."""
    n = letters.shape[1]
    small, large = (letters >= 97).any(axis=1), (letters < 97).any(axis=1)
    narrow = ((letters | 32) <= ord("f")).all(axis=1) & (small != large)
    scores = np.zeros(len(letters))
    for name, rows in (("lower", small & ~large & ~narrow), ("base32", large & ~small & ~narrow), ("base62", small & large),
                       ("hex", narrow & small), ("HEX", narrow & large)):
        if not rows.any():
            continue
        size = len(ALPHABETS[name])
        values = PLACES[name][letters[rows]]
        k = len(values)
        at = np.arange(k)[:, None]
        classes = max(2, min(size, n // 5))
        expected = np.bincount(np.arange(size) * classes // size, minlength=classes) * (n / size)
        seen = np.bincount((at * classes + values * classes // size).ravel(), minlength=k * classes).reshape(k, classes)
        x = ((seen - expected) ** 2 / expected).sum(axis=1)
        spread = 2 / (9 * (classes - 1))
        uniform = np.where(x <= 0, 1.0, 0.5 * _erfc((np.cbrt(x / (classes - 1)) - (1 - spread)) / math.sqrt(2 * spread)))
        counts = np.bincount((at * size + values).ravel(), minlength=k * size).reshape(k, size)
        statistic = (counts * counts).sum(axis=1) * size / n - n
        variety = _erfc(np.maximum(0, (statistic - (size - 1)) / math.sqrt(2 * (size - 1) * (n - 1) / n)) / math.sqrt(2))
        upper = 2 * values >= size
        a = upper.sum(axis=1)
        mean = 2 * a * (n - a) / n + 1
        variance = (mean - 1) * (mean - 2) / (n - 1)
        changes = 1 + (upper[:, 1:] != upper[:, :-1]).sum(axis=1)
        order = np.where(variance > 0, _erfc(np.abs(changes - mean) / np.sqrt(np.where(variance > 0, 2 * variance, 1))), 1.0)
        order = np.where((a == 0) | (a == n), 2.0 ** (1 - n), order)
        off = values - values.mean(axis=1, keepdims=True)
        width = (off * off).sum(axis=1)
        r = (off[:, 1:] * off[:, :-1]).sum(axis=1) / np.where(width > 0, width, 1)
        serial = np.where(width > 0, _erfc(np.abs(r + 1 / n) * math.sqrt(n / 2)), 2.0 ** (1 - n))
        half = -sum(np.log(np.maximum(1e-300, p)) for p in (uniform, variety, order, serial))
        scores[rows] = np.exp(-half) * (1 + half + half ** 2 / 2 + half ** 3 / 6)
    return scores


def letter_strings(text: str) -> list[np.ndarray]:
    """The letters of the whole text, cut into strings of each length in turn: one matrix a length class."""
    letters = np.frombuffer(text.encode("ascii", "ignore"), np.uint8)
    letters = letters[((letters | 32) >= 97) & ((letters | 32) <= 122)]
    turn = sum(LENGTH_CLASSES)
    whole = len(letters) // turn
    found, at = [], 0
    for n in LENGTH_CLASSES:
        strings = letters[:whole * turn].reshape(whole, turn)[:, at:at + n]
        at += n
        if whole * turn + at <= len(letters):
            strings = np.concatenate([strings, letters[None, whole * turn + at - n:whole * turn + at]])
        found.append(strings)
    return found


def reference_scores(texts: list[list[np.ndarray]]) -> list[tuple[int, int, int]]:
    """``(length class, score bin, count)`` of what the strings of some texts score."""
    found = []
    for i, parts in enumerate(zip(*texts)):
        strings = np.concatenate(parts)
        for start in range(0, len(strings), SCORED_STRINGS):
            scores = np.maximum(letter_scores(strings[start:start + SCORED_STRINGS]), 1e-300)
            bins = SCORE_BINS - np.minimum(SCORE_BINS, (-10 * np.log10(scores)).astype(np.int64))
            kinds, counts = np.unique(bins, return_counts=True)
            found += zip([i] * len(kinds), kinds.tolist(), counts.tolist())
    return found


@lru_cache(maxsize=1)
def prior_references() -> list[tuple[int, int, int]]:
    """Scores of strings drawn by the letter frequencies of English.

    They count along with the corpus's own, so that p-values have a footing where it has few Latin letters.
    """
    draw = random.Random(1)
    text = "".join(draw.choices(list(LETTER_SHARES), list(LETTER_SHARES.values()), k=2000 * sum(LENGTH_CLASSES)))
    return reference_scores([letter_strings(text)])


def key_parts(text: str) -> list[tuple[int, int]]:
    """Ranges of a run of key characters to test: all of it, or what lies between the characters foreign to either alphabet."""
    if infer_encoding(text):
        return [(0, len(text))]
    parts = {m.span() for pattern in (BASE64_PART, BASE64URL_PART) for m in pattern.finditer(text)}
    # The most random of overlapping parts stands for them all.
    kept: list[tuple[int, int]] = []
    for start, end in sorted(parts, key=lambda p: (-score_bin(randomness(text[slice(*p)])), p)):
        if all(end <= s or e <= start for s, e in kept):
            kept.append((start, end))
    return sorted(kept)


def random_candidates(text: str, base: list[tuple[int, str, int]]) -> list[tuple[int, int, int, int]]:
    """``(start, end, length class, score bin)`` of possible secrets outside the known formats."""
    found = []
    for m in KEY_RUN.finditer(text):
        for start, end in key_parts(m[0]):
            key, start, end = m[0][start:end], m.start() + start, m.start() + end
            if not any(s < end and start < e for s, _, e in base):
                found.append((start, end, length_class(len(key)), score_bin(randomness(key))))
    return found


def scan_text(text: str) -> tuple:
    """Counts, digest and spans of the known formats, and scored candidates."""
    base = base_spans(text)
    kinds = [kind for _, kind, _ in base]
    return (kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
            hashlib.sha256(_spans_text(base).encode()).hexdigest(),
            [(start, KIND_ORDER[kind], kind, end) for start, kind, end in base], random_candidates(text, base))


def random_thresholds(scanned: DataFrame, false_discovery_rate: float) -> dict[int, int]:
    """Lowest score bin, per length class, that the Benjamini-Hochberg rule accepts.

    A bin's p-value is the share of reference strings that score at least as high.  The tables
    hold one row per class and bin, whatever the size of the corpus.
    """
    def histogram(column: str, name: str, n: Column) -> DataFrame:
        return scanned.select(F.explode(column).alias("x")).groupBy("x.class", "x.bin").agg(F.sum(n).alias(name))

    prior = scanned.sparkSession.createDataFrame(prior_references(), "class int, bin int, references bigint")
    both = (histogram("_candidates", "candidates", F.lit(1))
            .unionByName(histogram("_references", "references", F.col("x.n")), True).unionByName(prior, True)
            .groupBy("class", "bin").agg(F.coalesce(F.sum("candidates"), F.lit(0)).alias("candidates"),
                                         F.coalesce(F.sum("references"), F.lit(0)).alias("references")))
    higher = Window.partitionBy("class").orderBy(F.desc("bin"))
    whole = Window.partitionBy("class")
    tail = both.select(
        "class", "bin", F.sum("candidates").over(higher).alias("found"), F.sum("candidates").over(whole).alias("tested"),
        ((1 + F.sum("references").over(higher)) / (1 + F.sum("references").over(whole))).alias("p"))
    accepted = (tail.where("tested > 0").where(F.col("p") <= false_discovery_rate * F.col("found") / F.col("tested"))
                .groupBy("class").agg(F.min("bin").alias("bin")))
    return {row["class"]: row["bin"] for row in accepted.collect()}


def _scanned(documents: DataFrame) -> DataFrame:
    shared_work_root(documents.sparkSession)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def make():
        held, strings, length = [], [], 0

        def scan(row: tuple | None) -> list[tuple]:
            nonlocal length
            if row is not None:
                text = row[1] or ""
                held.append((row[0], *scan_text(text)))
                strings.append(letter_strings(text))
                length += len(text)
                if len(held) < HELD_TEXTS and length < HELD_LENGTH:
                    return []
            # Only the sum of reference scores counts, so one row carries those of all.
            found = [(*values, reference_scores(strings) if i == 0 else []) for i, values in enumerate(held)]
            held.clear()
            strings.clear()
            length = 0
            return found
        return scan

    return map_rows(
        documents.select("doc_id", "text"), make,
        f"doc_id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "_base array<struct<start:int,place:int,kind:string,end:int>>, "
        "_candidates array<struct<start:int,end:int,class:int,bin:int>>, "
        "_references array<struct<class:int,bin:int,n:int>>", holds=True).checkpoint()


def scan_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Spans of possible secrets in every text, in code points with exclusive ends.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``, ``base_sha256`` of the
    known formats' spans and ``spans``, all as ``kind:start:end`` by start, then kind, joined by
    commas.  A null text counts as empty.  One row per input row, repeated rows included; other
    columns are ignored.
    """
    scanned = _scanned(documents)
    limits = random_thresholds(scanned, false_discovery_rate)
    limit = F.array(*(F.lit(limits.get(i, SCORE_BINS + 1)) for i in range(len(LENGTH_CLASSES))))
    found = F.transform(
        F.filter("_candidates", lambda c: c["bin"] >= limit[c["class"]]),
        lambda c: F.struct(c["start"].alias("start"), F.lit(KIND_ORDER["random"]).alias("place"),
                           F.lit("random").alias("kind"), c["end"].alias("end")))
    spans = F.transform(F.array_sort(F.concat("_base", found)),
                        lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return scanned.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(spans, ",").alias("spans"))



def redact(text: str, limits: dict[int, int], mark: str) -> str:
    """``text`` with every possible secret replaced; overlapping spans give one mark."""
    base = base_spans(text)
    spans = [(start, end) for start, _, end in base]
    if limits:
        spans += [(start, end) for start, end, size, score in random_candidates(text, base) if score >= limits.get(size, SCORE_BINS + 1)]
    kept, at = [], 0
    for start, end in sorted(spans):
        if start >= at:
            kept += [text[at:start], mark]
        at = max(at, end)
    return "".join([*kept, text[at:]])


def redact_secrets(documents: DataFrame, false_discovery_rate: float = 0.05, mark: str = "[secret]") -> DataFrame:
    """``documents`` with possible secrets replaced by a mark; only ``text`` and ``n_chars`` change."""
    limits = random_thresholds(_scanned(documents), false_discovery_rate)

    @F.pandas_udf("string")
    def clean(texts):
        return texts.map(lambda t: redact(t, limits, mark), na_action="ignore")

    cleaned = documents.withColumn("text", clean("text"))
    if "n_chars" in documents.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return cleaned
