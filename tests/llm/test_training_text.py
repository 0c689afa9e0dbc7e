"""Fill-in-the-middle texts, SentencePiece ids and ranked search against plain
Python, through the jobs that write their digests. All rows are made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from outreach.llm import fill_in_middle, lexical_search, queries, sentence_pieces
from outreach.session import work_dir


def sentence(seed, n=40):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone amber Cloud quiet lantern moss dune, ember vale. él".split()) for _ in range(n))


# Null, empty, blank and long texts, marks and vocabulary names inside texts,
# odd white space, a copy, and a repeated row.
TEXTS = {i: sentence(i) for i in range(1, 60)} | {
    60: None, 61: "", 62: " \t\n ", 63: sentence(63, 6000), 64: "a <P> b", 65: "  two  spaces \n\n end ", 66: "one", 67: sentence(1),
    68: "<0x0A> <s> </s> ▁x▁ \x00 \U0001d4b3 é ﬁ", 69: "é" * 3000, 70: "<", 71: "River RIVER river", 72: " no break\x0b",
}
ITEMS = [(1, "amber river"), (2, None), (3, "!?"), (4, "River river stone él"), (5, "unheard"), (6, sentence(3)), (7, "amber river")]


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "made-up-corpus")
    rows = [(i, t, "x", 1) for i, t in TEXTS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, id string, n int").repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def middle_row(i, text):
    tokens = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n, h = len(tokens), hashlib.sha256(f"42:{i}".encode()).hexdigest()
    a, b, c, d = (int(h[k : k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or c % 100 >= 50:
        return (i, n, "plain", None, None, sha(text), sha(text))
    x, y = sorted((a % (n + 1), b % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (tokens[:x], tokens[x:y], tokens[y:]))
    if d % 100 < 80:
        return (i, n, "spm", len(prefix), len(middle), sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text))
    return (i, n, "psm", len(prefix), len(middle), sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text))


def test_middles_are_moved_and_restored(spark, folder):
    found = {tuple(r) for r in queries.fill_in_middles(spark, folder).collect()}
    assert found == {middle_row(i, t or "") for i, t in TEXTS.items()}
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_every_cut_can_be_undone():
    text = "ab <é> c\n".encode()
    for form in ("psm", "spm"):
        for first in range(len(text) + 1):
            for second in range(first, len(text) + 1):
                made = bytes(fill_in_middle.arrange(text, first, second, form))
                assert fill_in_middle.restored(made, form) == text


def test_missing_and_text_keys_are_cut_too(spark):
    docs = spark.createDataFrame([(None, sentence(5)), ("k", sentence(5)), ("k", sentence(5))], "name string, text string")
    made = fill_in_middle.restore(fill_in_middle.transform(docs, key="name", share=100))
    rows = made.collect()
    assert {r.restored for r in rows} == {sentence(5)} and all(r.form != "plain" for r in rows)
    assert len({r.output for r in rows if r.name == "k"}) == 1
    assert fill_in_middle.transform(docs.limit(0), key="name").count() == 0


def test_sentence_pieces_equal_the_library(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_proto=sentence_pieces.read_model())
    expected = set()
    for i, text in TEXTS.items():
        ids = library.encode(text or "")
        expected.add((i, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert {tuple(r) for r in queries.encode_sentence_pieces(spark, folder).collect()} == expected


def test_sentence_piece_merges_without_the_library(monkeypatch):
    codec = sentence_pieces.PieceCodec(sentence_pieces.read_model())
    parts = ["▁river,", "▁" * 7 + "x", "▁" * 100, "▁" + "é" * 200, "▁" + "stone" * 30, "▁\n\n", "▁ǆ𝒳", "▁a"]
    expected = codec.library.encode([x[1:].replace("▁", " ") for x in parts])
    for short in (0, 48, 1000):  # all by heap, mixed, all together
        monkeypatch.setattr(sentence_pieces, "SHORT", short)
        ids, starts = codec.merge(parts)
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == expected
    with pytest.raises(ValueError, match="differ"):
        codec.check(["▁river"], np.array([1]), np.array([0, 1]))


def ranked(texts, items, k=10):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = {i: Counter(split(t)) for i, t in texts if split(t)}
    count, length = len(docs), sum(sum(d.values()) for d in docs.values())
    holding = Counter(t for d in docs.values() for t in d)
    rows = set()
    for item, text in items:
        scores = {}
        for i, d in docs.items():
            norm = 25 + 75 * sum(d.values()) * count // length
            scores[i] = sum(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 8 * norm)) for t in split(text))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    return rows


def test_ranked_search_equals_plain_search(spark, folder):
    found = queries.search_benchmark(spark, folder).collect()
    assert {tuple(r) for r in found} == ranked(TEXTS.items(), ITEMS) and len(found) == len({(r.item_id, r["rank"]) for r in found})


def test_search_in_small_tiles_and_blocks(spark, folder, monkeypatch):
    docs, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    found = {tuple(r) for r in lexical_search.search(docs, items, k=2).collect()}
    assert found == ranked(TEXTS.items(), ITEMS, 2)
    assert lexical_search.search(docs, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert lexical_search.search(docs.limit(0), items).count() == 0


def test_copies_beyond_a_tile_tie_by_id(spark):
    """1,500 equal documents score alike in three tiles; the lowest ids win."""
    docs = spark.range(1500).select((1499 - F.col("id")).alias("doc_id"), F.lit("amber river").alias("text")).union(
        spark.range(2000, 4000).select("id", F.lit("stone"))).coalesce(1)
    items = spark.createDataFrame([("a", "amber")], "item_id string, text string")
    assert [r.doc_id for r in lexical_search.search(docs, items, k=4).orderBy("rank").collect()] == [0, 1, 2, 3]


def test_products_stay_exact_beyond_53_bits():
    impacts = np.array([[999_999, 1], [3, 7]])
    weights = np.array([[20_000_000_011], [12_345]])
    assert lexical_search._product(impacts, weights).tolist() == [[999_999 * 20_000_000_011 + 12_345], [3 * 20_000_000_011 + 7 * 12_345]]


def test_terms_of_odd_texts():
    found, text = lexical_search.terms(pa.array(["A-b É", None, "", "x1_y"]))
    assert found.to_pylist() == ["a", "b", "É", "x1", "y"] and text.tolist() == [0, 0, 0, 3, 3]
