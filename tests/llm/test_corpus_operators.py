"""Corpus operators against plain Python on small rows made up for the tests."""

import hashlib
import json
import math
import os
import random
import re
from array import array
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from outreach.llm import (
    byte_pairs, decontaminate, language_model, order_minhash, personal_data, quality, simhash, substrings, token_counts, token_files,
)
from outreach.llm.words import id_blocks
from outreach.session import work_dir

SCHEMA = "doc_id long, text string, id string, n_words int, spans string"
SPACE = b" \t\n\r\x0b\x0c"


def sentence(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice("river stone amber Cloud quiet lantern moss dune ember vale".split()) + str(pick.randint(0, 99)) for _ in range(n))


# Odd rows: null, empty, blank, very long, exact and near copies, a repeated
# row, a repeated and a missing id, and columns named like those of operators.
TEXTS = [
    (1, sentence(1)), (2, sentence(2) + "\n\n  " + sentence(1)), (3, None), (4, ""), (5, " \t "), (6, sentence(1)),
    (7, sentence(1).replace("a", "A", 1)), (8, sentence(8, 5000)), (9, "one"), (9, "one"), (10, sentence(10) + " \U0001d4b3 é"),
    (10, sentence(11)), (None, sentence(12)), (-5, sentence(2)),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, None) for i, t in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def rows(frame, *columns):
    return Counter(tuple(r[c] for c in columns) for r in frame.collect())


def test_repeated_passages_are_removed(docs, none):
    seen, expected = set(), Counter()
    for i, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[i, len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode()] += 1
    assert rows(substrings.remove_repeats(docs), "doc_id", "n_words", "n_removed", "kept") == expected
    assert substrings.remove_repeats(none).count() == 0


def test_near_duplicates(docs, none):
    found = simhash.near_duplicates(docs).collect()
    group = {r.doc_id: r.component_id for r in found}
    assert group[6] == group[7] == 1 and group[4] == group[5] == 3 and group[8] == 8 and len(found) == len(TEXTS)
    words = TEXTS[0][1].lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert {r.fingerprint & (1 << 64) - 1 for r in found if r.doc_id == 1} == {bits}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {-5, 1, 3, 8, 9, 10, None} | ({2} if group[2] == 2 else set())
    assert simhash.near_duplicates(none).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_connect_what_is_close(spark, bits):
    pick, values = random.Random(bits), {0, 1 << 63}
    while len(values) < 300:
        near = pick.choice(sorted(values)) if pick.random() < 0.8 else pick.getrandbits(64)
        values.add(near ^ sum({1 << pick.randint(0, 63) for _ in range(pick.randint(0, 4))}))
    root = {v: v for v in values}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for a in values:
        for b in values:
            if (a ^ b).bit_count() <= bits:
                root[find(a)] = find(b)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    links = simhash.near_links(spark.createDataFrame([(signed(v),) for v in values], "fingerprint long"), bits)
    got = {r.node: r.root for r in simhash.connected(links).collect()}
    groups = lambda name: {frozenset(v for v in values if name(v) == n) for n in {name(v) for v in values}}
    assert groups(lambda v: got.get(signed(v), signed(v))) == groups(find)


def test_language_model(docs, none):
    held = F.col("doc_id") == 8
    found = language_model.score(docs, held, states=3, rounds=3)
    train = [(t or "").encode().lower().split() + [None] for i, t in TEXTS if i != 8]
    counts = Counter(w for t in train for w in t)
    total = sum(counts.values())
    expected = Counter()
    for i, text in TEXTS:
        tokens = (text or "").encode().lower().split() + [None]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        expected[i, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 6)] += 1
    assert rows(found.withColumn("b", F.round("base_score", 6)), "doc_id", "n_tokens", "n_known", "train_tokens", "b") == expected
    assert all(r.score < 0 for r in found.collect()) and language_model.score(none, held).count() == 0


def test_forward_recursion_sums_over_all_paths():
    import itertools

    import numpy as np

    model = language_model.Model.initial(2)
    classes = np.array([5, 9, 0, 7, 0])
    got = language_model.log_likelihood(model, classes, np.array([0, 3, 5]))
    for text, value in ((classes[:3], got[0]), (classes[3:], got[1])):
        total = 0.0
        for path in itertools.product(range(2), repeat=len(text)):
            p = model.start[path[0]] * model.emit[path[0], text[0]]
            for a, b, c in zip(path, path[1:], text[1:]):
                p *= model.move[a, b] * model.emit[b, c]
            total += p
        assert math.isclose(value, math.log10(total))


def test_benchmark_passages(spark, docs, none):
    items = [(1, " ".join(sentence(1).split()[5:30])), (2, "one"), (3, None), (4, "..."), (5, sentence(99)), (None, sentence(2)), (6, "quiet ONE")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    expected = Counter()
    for i, text in TEXTS:
        words, hit, ids = split.findall((text or "").lower()), set(), set()
        for item, passage in items:
            own = split.findall((passage or "").lower())
            size = min(10, len(own))
            windows = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own and item else set()
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    ids.add(str(item))
        expected[i, len(words), len(hit), ",".join(sorted(ids))] += 1
    found = decontaminate.benchmark_hits(docs, benchmark, prefix="b_")
    assert rows(found.withColumn("b_items", F.array_join("b_items", ",")), "doc_id", "b_n_words", "b_n_hit", "b_items") == expected
    clean = {r.doc_id: r.b_clean_text for r in found.collect()}
    assert clean[8] == dict(TEXTS)[8] and clean[9] == "" and len(clean[1].split()) == 35
    assert decontaminate.benchmark_hits(none, benchmark, prefix="b_").count() == 0


def test_personal_data(spark, none):
    # Made-up contact data on reserved hosts, addresses and numbers.
    texts = {
        1: "a@b.example_x@d.example 1.2.3.4.5 256.1.1.1", 2: "é 4111 1111 1111 1111, +1 (555) 010-2030.", 3: None, 4: "", 5: "9" * 3000,
        6: "x" * 3000 + "@a.example", 7: "\U0001d4b3 a@b.example", 8: "4111 1111 1111 1112",
    }
    docs = spark.createDataFrame([*texts.items(), (7, texts[7])], "doc_id long, text string")
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans if s.passes] for r in personal_data.find(docs).collect()}
    assert found == {
        1: [(0, 11, "email"), (11, 23, "email"), (24, 31, "ip")], 2: [(2, 21, "card"), (23, 40, "phone")], 3: [], 4: [], 5: [],
        6: [(0, 3010, "email")], 7: [(2, 13, "email")], 8: []}
    clean = personal_data.redact(docs)
    assert clean.count() == 9 and {r.doc_id: r.text for r in clean.collect()}[2] == "é [card], [phone]."
    assert personal_data.find(none).count() == 0


def test_order_minhash(docs, none):
    found = order_minhash.compare_edits(docs).collect()
    order = sorted(TEXTS, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    expected = Counter()
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        edited = text[: len(text) - len(text) // 2] + after[: len(text) // 2]
        expected[i, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[6] != prints[7] and all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in found)
    assert {r.near_edited > r.near_next for r in found if r.doc_id == 8} == {True}
    assert order_minhash.compare_edits(none).count() == 0


@pytest.fixture(scope="module")
def tokens():
    return byte_pairs.read_ranks()


def test_byte_pairs_and_section_counts(docs, none, tokens):
    codec = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    expected = Counter((i, array("I", codec.encode_ordinary(t or "")).tobytes(), (t or "").encode()) for i, t in TEXTS)
    assert rows(byte_pairs.decode(byte_pairs.encode(docs, tokens), tokens), "doc_id", "ids", "decoded") == expected
    assert rows(byte_pairs.encode(docs, tokens, decoded=True), "doc_id", "ids", "decoded") == expected
    texts = dict(TEXTS[:9])
    for r in token_counts.section_tokens(docs.where("doc_id < 9"), tokens).collect():
        text = texts.get(r.doc_id, TEXTS[-1][1]) or ""
        assert r.n_tokens == sum(s.tokens for s in r.sections) == len(codec.encode_ordinary(text))
        assert "".join(text[s.start : s.end] for s in r.sections) == text
    assert byte_pairs.encode(none, tokens).count() == token_counts.section_tokens(none, tokens).count() == 0


def test_a_token_counts_for_the_section_with_most_of_it():
    import numpy as np

    counts, crossing = token_counts.attributed(np.array([2, 6, 8]), np.array([3, 7, 8]))
    assert counts.tolist() == [1, 2, 0] and crossing == 2


def test_token_files(spark, docs, none):
    path = work_dir(spark, "test-token-files")
    token_files.write_token_files(docs, path)
    codec = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, expected = 0, Counter()
    for i, text in sorted(TEXTS, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = [*codec.encode(text or "", add_special_tokens=False).ids, 0]
        expected[i, start, array("I", ids).tobytes()] += 1
        start += len(ids)
    assert rows(token_files.read_token_files(spark, path), "doc_id", "start", "ids") == expected
    shard = token_files.Shard(spark.read.parquet(path).first()["data"])
    assert [shard.document(i).tolist() for i in range(len(shard.ends))] == [x.tolist() for x in shard.documents()]
    empty = work_dir(spark, "test-token-files")
    token_files.write_token_files(none, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_parts_encode_like_whole_texts(wide):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        data = json.load(file)
    if wide:  # made up for the test: a vocabulary with a token of two spaces
        data["model"]["vocab"]["\u0120\u0120"] = len(data["model"]["vocab"])
        data["model"]["merges"].insert(0, ["\u0120", "\u0120"] if isinstance(data["model"]["merges"][0], list) else "\u0120 \u0120")
    encoder, codec, pick = token_files.PartEncoder(json.dumps(data)), Tokenizer.from_str(json.dumps(data)), random.Random(1)
    codec.encode_special_tokens = True
    marks = [" ", " ", "  ", "\n", "\t", "a", "the", "'s", "'", "1", "!", "\xa0", "\u3000", "\x85", "\x1c", "é", "×", "д", "\u0301", "<|endoftext|>"]
    texts = ["".join(pick.choices(marks, k=pick.randint(0, 10))) for _ in range(20_000)] + [None]
    ids, ends = encoder.encode(pa.array(texts)[5:])
    expected = [x.ids for x in codec.encode_batch([t or "" for t in texts[5:]], add_special_tokens=False)]
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == expected


def test_pairs_are_replaced_until_none_is_frequent():
    pick = np.random.default_rng(1)
    documents = [np.minimum(pick.geometric(0.05, size), 50_000) for size in (0, 1, 5000, 0, 20_000)] + [np.full(1000, 7)]
    ids, ends = np.concatenate(documents).astype(np.uint32), np.cumsum([len(d) for d in documents])
    shard = token_files.Shard(token_files.compress(ids, ends))
    assert [d.tolist() for d in shard.documents()] == [d.tolist() for d in documents]
    assert all(shard.document(i).tolist() == d.tolist() for i, d in enumerate(documents))
    left = Counter(pair for part in np.split(shard.symbols, shard.stops[:-1]) for pair in zip(part.tolist(), part[1:].tolist()))
    assert len(shard.pairs) < token_files.MOST_SYMBOLS - token_files.FIRST_RULE and max(left.values()) < token_files.LEAST


def test_quality_on_held_out_texts(spark, none):
    made = [(i, sentence(i, 40) if i % 3 else sentence(i, 40).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(300)]
    docs = spark.createDataFrame(made, "doc_id long, text string, quality int")
    labels = docs.select("doc_id", "quality")
    model = quality.train(docs.drop("quality"), labels, F.col("doc_id") % 5 == 0)
    scored = quality.score(docs, model).where("doc_id % 5 = 0").collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in scored) >= 0.95 * len(scored)
    odd = quality.score(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].score == odd[1].score and 0 <= odd[0].score <= 1
    unlabelled = quality.train(docs, labels.where("false"), F.lit(False))
    assert {r.score for r in quality.score(docs, unlabelled).collect()} == {0.5}
    assert quality.score(none, model).count() == 0


def test_one_common_format_does_not_hide_other_personal_data(spark):
    # Made-up contact data on reserved hosts and numbers.
    texts = [(i, "write to a@b.example now") for i in range(300)] + [(300, "+1 (555) 010-2030 192.0.2.204"), (301, "please call 555 010 2030 today"), (302, "rows 555 010 2030")]
    spans = personal_data.proposed(spark.createDataFrame(texts, "id long, text string").withColumn("text_key", F.xxhash64("text")), ["id", "text_key"])
    for sample in (8, 4000):
        chosen = personal_data.train(spans, sample).chosen(spans).where("kind = 'phone'")
        assert {(r.id, r.start, r.end) for r in chosen.collect()} >= {(300, 0, 17), (301, 12, 24)}


@pytest.mark.parametrize("ids", [
    [*range(400), 10**12], [None] * 300 + [*range(100)], [7] * 300 + [*range(100)], [None] * 400, [None, *range(-200, 200)]])
def test_blocks_hold_bounded_text_in_order_of_ids(spark, ids):
    docs = spark.createDataFrame([(i, f"{n:05d}" * 20) for n, i in enumerate(ids)], "id long, text string").repartition(3)
    block, count = id_blocks(docs, "id", "text", 4000)
    found = docs.select("id", block.alias("block")).collect()
    assert max(Counter(r.block for r in found).values()) <= 80 and all(0 <= r.block < count <= 30 for r in found)
    order = sorted(found, key=lambda r: (r.block, r.id is not None, r.id or 0))
    assert [r.id for r in order] == sorted(ids, key=lambda i: (i is not None, i or 0))
    numbered = order_minhash.with_next(docs, "id", block_bytes=4000).where("NOT extra").collect()
    assert len(numbered) == len(ids) and Counter(r.next_text for r in numbered) == Counter(r.text for r in numbered)


def test_one_row_of_each_group_stays(spark):
    texts = [(None, sentence(1)), (None, sentence(1)), (1, sentence(2)), (1, sentence(2)), (2, sentence(3)), (3, sentence(3)), (3, sentence(4)), (4, sentence(1))]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
    assert rows(kept, "doc_id", "text") == Counter([(4, sentence(1)), (1, sentence(2)), (2, sentence(3)), (3, sentence(4))])


@pytest.mark.parametrize("sets", [simhash.MAX_SETS, 0])
def test_texts_stay_in_place_when_near_copies_are_dropped(spark, monkeypatch, sets):
    """However large the table is; only a huge one has its texts moved."""
    monkeypatch.setattr(simhash, "MAX_SETS", sets)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        texts = [(i, sentence(i % 150)) for i in range(300)]
        kept = simhash.drop_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(3))
        plan = kept._jdf.queryExecution().executedPlan().toString()
        assert rows(kept, "doc_id", "text") == Counter(texts[:150]) and ("hashpartitioning" in plan) == (sets == 0)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_benchmark_passages_in_documents_without_an_id(spark):
    found = decontaminate.benchmark_hits(
        spark.createDataFrame([(None, sentence(1)), (None, sentence(2)), (1, sentence(2))], "doc_id long, text string"),
        spark.createDataFrame([(1, " ".join(sentence(1).split()[5:30]))], "item_id long, text string"))
    assert rows(found, "doc_id", "n_hit") == Counter([(None, 25), (None, 0), (1, 0)])


def test_quality_learns_from_four_thousand_texts(spark, monkeypatch):
    docs = spark.range(4100).selectExpr("id AS doc_id", "concat('text ', id) AS text", "int(id % 2) AS quality")
    monkeypatch.setattr(quality, "fit", len)
    assert quality.train(docs.drop("quality"), docs.select("doc_id", "quality"), F.lit(False)) == 4000
