"""Merkle manifest, licence scan and token alignment on small made-up rows, against plain versions of the same rules."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from fleetsense.llm.license_scan import Template, license_places, license_summary, scan_licenses, text_words
from fleetsense.llm.license_templates import MIT, PHRASES
from fleetsense.llm.merkle_manifest import folded_root, merkle_manifest, record_digest
from fleetsense.llm.token_alignment import BYTE_VOCABULARY, PIECE_MODEL, align_documents, overlaps, shared_cuts

RECORD = "doc_id long, source string, text string, leaf string, record string, tree string"


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_top(digests):
    while len(digests) > 1:
        digests = [sha(*digests[i:i + 3]) for i in range(0, len(digests), 3)]
    return digests[0]


@pytest.fixture(scope="module")
def records():
    """Made-up records: sources of 1 to 29 records, a null source, null ids and texts, and repeated rows."""
    rows = [(i, source, f"text {i} é\n", "own", "own", "own")
            for source, n in (("b", 29), ("a", 9), ("é", 1), (None, 4)) for i in range(n)]
    return rows + [(None, "a", None, None, None, None), (None, "a", None, None, None, None), (3, "b", "", None, None, None)]


def test_manifest_equals_a_plain_tree(spark, records):
    leaf = record_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    found = merkle_manifest(spark.createDataFrame(records, RECORD), leaf).withColumn(
        "folded", folded_root(F.col("leaf"), F.col("proof"))).collect()
    leaves = {}
    for i, source, text, *_ in records:
        leaves.setdefault(source, []).append((i is not None, i, sha(field(i), field(source), field(text))))
    tops = {s: plain_top([x for *_, x in sorted(v, key=lambda r: (r[0], r[1] or 0, r[2]))]) for s, v in leaves.items()}
    root = plain_top([tops[s] for s in sorted(tops, key=lambda s: (s is not None, (s or "").encode()))])
    assert len(found) == len(records)
    assert Counter((r["source"], r["leaf"]) for r in found) == Counter((s, x) for s, v in leaves.items() for *_, x in v)
    assert all(r["subroot"] == tops[r["source"]] and r["root"] == root == r["folded"] for r in found)
    # Columns that are not named like a result come back as they were.
    assert Counter((r["doc_id"], r["text"], r["record"], r["tree"]) for r in found) == Counter((r[0], r[2], r[4], r[5]) for r in records)


def test_manifest_tells_a_changed_record(spark, records):
    df = spark.createDataFrame(records, RECORD)
    manifest = merkle_manifest(df, record_digest(F.col("doc_id"), F.col("text")))
    changed = F.when(F.col("doc_id") == 7, F.concat("text", F.lit("!"))).otherwise(F.col("text"))
    checked = manifest.select("doc_id", (folded_root(record_digest(F.col("doc_id"), changed), F.col("proof")) == F.col("root")).alias("ok"))
    assert all(r["ok"] == (r["doc_id"] != 7) for r in checked.collect())


def test_manifest_of_one_and_of_no_record(spark):
    leaf = record_digest(F.col("doc_id"))
    one = merkle_manifest(spark.createDataFrame([(1, "a", None, None, None, None)], RECORD), leaf).first()
    assert one["leaf"] == one["subroot"] == one["root"] == sha("1:1") and one["proof"] == []
    assert merkle_manifest(spark.createDataFrame([], RECORD), leaf).count() == 0


def test_template_regions():
    template = Template("[[the]] work is {{0-2}} free [[of {{charge|cost}}]] {{version|v}} 2")

    def end(text):
        words = text_words(text)
        return template.match(words, words.index(b"work"))

    assert end("The work is free v 2") == 6
    assert end("WORK is quite (really) free of cost, version 2!") == 9
    assert end("work is a b c free v 2") is None
    assert end("work is free of v 2") is None
    assert end("work is not free of charge for you v 2") is None
    assert end("work is free v") is None


def test_mandatory_wording_must_match_exactly():
    text = MIT.replace("[[(including the next paragraph)]]", "").replace("{{1-12}}", "the authors or copyright holders")
    words = text_words("Copyright 2020 A. Nobody. " + text + " End.")
    assert ("template", "mit", 4, len(words) - 1) in license_places(words, {}, (("mit", MIT),))
    assert license_places(text_words(text.replace("publish, ", "")), {}, (("mit", MIT),)) == []


def test_licenses_equal_a_plain_search(spark):
    draw = random.Random(5)
    parts = ["mit", "license", "MIT License", "the", "GNU general-public\nLICENSE", "cc by", "cc", "by", "apache license", "é", "—", "x9"]
    texts = [" ".join(draw.choices(parts, k=draw.randrange(30))) for _ in range(60)]
    texts += [None, "", " \n", "x" * 300_000, "Released under the MIT License.", "CC BY-NC-SA 4.0"] + texts[:3]
    rows = [(i if i % 9 else None, t, "clash") for i, t in enumerate(texts)]
    scanned = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, places string"))
    found = license_summary(scanned).collect()

    def expected(text):
        words = [w for w in "".join(c.lower() if c.isascii() and c.isalnum() or ord(c) > 127 else " " for c in text or "").split(" ") if w]
        places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))

    assert Counter((r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for r in found) == \
        Counter((i, *expected(t)) for i, t, _ in rows)
    assert all(set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1 for r in found)
    assert {r["labels"] for r in found if r["n_words"] == 6 and r["doc_id"] == 65} == {"cc-by,cc-by-nc-sa-4.0"}
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shared_cuts_and_overlaps_equal_brute_force():
    draw = random.Random(3)
    for _ in range(400):
        size = draw.randrange(1, 60)
        a, b = (sorted({*draw.sample(range(1, size + 1), draw.randrange(size)), size}) for _ in range(2))
        both = sorted(set(a) & set(b))
        assert shared_cuts(a, b) == [(a.index(c) + 1, b.index(c) + 1) for c in both]
        spans_a, spans_b = (list(zip([0, *x], x)) for x in (a, b))
        assert sorted(overlaps(a, b)) == [(i, j) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e]


def test_alignment_equals_whole_text_tokenizers(spark):
    """Groups, links and document counts against both libraries applied to each text as a whole."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    coarse = Tokenizer.from_file(os.path.join(folder, BYTE_VOCABULARY))
    coarse.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
    draw = random.Random(11)
    parts = ["Hello", "world", "tokenisation", "don't", "12345", "\n", "\n\n", " ", "   ", "\t", "\r\n", "});", "été", ",", ".", "<s>",
             "<|endoftext|>", "unbelievable", "\x1c", " ", "　", "\x00", "-", "x" * 70]
    texts = ["".join(draw.choice(parts) + " " * (draw.random() < 0.5) for _ in range(draw.randrange(1, 40))) for _ in range(150)]
    texts += [None, "", " ", "\n", "a mark ▁ in the text", "日本語のテキスト", texts[0], "word " * 3000]
    rows = [(i, t, "clash") for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in align_documents(spark.createDataFrame(rows, "doc_id long, text string, block string"), block_links=300).collect()}

    def cut(text):
        """Ids and end offsets of both tokenizers; a character of a byte-level token is a byte."""
        a, b = coarse.encode(" " + text, add_special_tokens=False), pieces.encode(text)
        sizes_b = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        return a.ids, list(accumulate(map(len, a.tokens))), b, list(accumulate(sizes_b))

    linked, documents_with = {}, Counter()
    for i, text in enumerate(texts):
        if not text or "▁" in text:
            assert (found[i]["groups"], found[i]["n_a"], found[i]["n_b"], found[i]["n_links"], found[i]["count_sum"]) == ("", 0, 0, 0, 0)
            continue
        a, ends_a, b, ends_b = cut(text)
        groups, a0, b0 = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            a1, b1 = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(f"{','.join(map(str, a[a0:a1]))}|{','.join(map(str, b[b0:b1]))}")
            a0, b0 = a1, b1
        assert found[i]["groups"] == ";".join(groups), repr(text)
        assert (found[i]["n_a"], found[i]["n_b"], found[i]["n_groups"]) == (len(a), len(b), len(groups))
        linked[i] = [(a[x], b[y]) for x, y in overlaps(ends_a, ends_b)]
        documents_with.update(set(linked[i]))
    highest = {}
    for (a, _), n in documents_with.items():
        highest[a] = max(n, highest.get(a, 0))
    for i, links in linked.items():
        assert found[i]["n_links"] == len(links)
        assert found[i]["count_sum"] == sum(documents_with[p] for p in links)
        assert found[i]["n_best"] == sum(documents_with[p] == highest[p[0]] for p in links)


def test_alignment_of_repeated_rows_null_ids_and_no_rows(spark):
    schema = "doc_id long, text string"
    found = align_documents(spark.createDataFrame([(1, "one text"), (1, "one text"), (None, "one text")], schema), digest=True).collect()
    assert len(found) == 3 and len({r["groups"] for r in found}) == 1
    assert all(r["count_sum"] == 3 * r["n_links"] and r["n_best"] == r["n_links"] for r in found)
    assert align_documents(spark.createDataFrame([], schema)).count() == 0
