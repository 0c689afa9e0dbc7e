"""A hidden Markov language model over word classes, trained on the corpus.

A word's class is given by its last letters. Hidden states emit classes, and a
class emits its words by their counts in the whole training corpus, so the
model has a fixed size however many words there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.words import Words, id_blocks, mixed, pieces
from outreach.session import materialize

CLASS_BITS = 10
CLASSES = 1 << CLASS_BITS  # class 0 is the end of a text
SEGMENT = 64


@dataclass
class Model:
    """Start, transition and emission probabilities of the hidden states."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray

    @classmethod
    def initial(cls, states: int, seed: int = 1) -> Model:
        random = np.random.default_rng(seed)
        emit = random.dirichlet(np.full(CLASSES, 2.0), states)
        move = np.full((states, states), 0.05 / max(1, states - 1))
        np.fill_diagonal(move, 0.95 if states > 1 else 1.0)
        return cls(np.full(states, 1 / states), move, emit)

    @classmethod
    def fitted(cls, counts: np.ndarray, states: int) -> Model:
        """From expected counts, each raised a little so that nothing is impossible."""
        start, move, emit = np.split(counts, [states, states + states * states])
        share = lambda x, least: (x + least) / (x + least).sum(-1, keepdims=True)
        return cls(share(start, 0.1), share(move.reshape(states, states), 0.1), share(emit.reshape(states, CLASSES), 0.01))


def _words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Words and a key for each: its hash, with its class in the low bits."""
    words = Words(texts, fold_case=True)
    padded = np.concatenate([np.zeros(2, np.uint8), words.buffer])
    upper = (padded >= ord("A")) & (padded <= ord("Z"))
    padded[upper] += 32
    length, tail = words.ends - words.starts, np.zeros(len(words.ends), np.uint64)
    for back in range(3):
        letter = padded[words.ends + 1 - back].astype(np.uint64)
        tail = tail * np.uint64(257) + np.where(length > back, letter + np.uint64(1), np.uint64(0))
    classes = np.uint64(1) + mixed(tail) % np.uint64(CLASSES - 1)
    return words, (words.hashes() & ~np.uint64(CLASSES - 1)) | classes


def _with_ends(words: Words, values: np.ndarray, end: float) -> tuple[np.ndarray, np.ndarray]:
    """Values of each text followed by one for its end, and where texts start."""
    return np.insert(values, words.first[1:], end), words.first + np.arange(words.count + 1)


def expected_counts(model: Model, segments: np.ndarray) -> np.ndarray:
    """Baum-Welch counts (starts, moves, emissions) of rows of classes; the
    value ``CLASSES`` fills up short rows and counts for nothing."""
    states, (rows, size) = len(model.start), segments.shape
    table = np.vstack([model.emit.T, np.ones(states)]).astype(np.float32)
    move = model.move.astype(np.float32)
    seen = table[segments.T]
    ahead, scale = np.empty_like(seen), np.empty((size, rows, 1), np.float32)
    now = model.start.astype(np.float32) * seen[0]
    for t in range(size):
        if t:
            now = (now @ move) * seen[t]
        scale[t] = now.sum(1, keepdims=True)
        now = now / scale[t]
        ahead[t] = now
    moves, back = np.zeros((states, states)), np.ones((rows, states), np.float32)
    for t in range(size - 1, 0, -1):
        come = seen[t] * back / scale[t]
        real = segments[:, t] < CLASSES
        moves += ahead[t - 1][real].T @ come[real]
        ahead[t] *= back
        back = come @ move.T
    ahead[0] *= back
    flat = segments.T.ravel()
    emitted = [np.bincount(flat, ahead[:, :, k].ravel(), CLASSES + 1)[:CLASSES] for k in range(states)]
    return np.concatenate([ahead[0].sum(0), (moves * model.move).ravel(), np.concatenate(emitted)])


def log_likelihood(model: Model, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Exact log10 probability of each text's classes by the scaled forward
    recursion; ``first`` says where texts start. Texts run side by side."""
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, table = first[:-1][order], np.ascontiguousarray(model.emit.T)
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    total = np.zeros(len(lengths))
    now = np.tile(model.start, (len(lengths), 1))
    for t, n in enumerate(active.tolist()):
        now = (now[:n] @ model.move if t else now[:n]) * table[classes[starts[:n] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        total[:n] += np.log10(scale)
    out = np.empty(len(lengths))
    out[order] = total
    return out


def train(docs: DataFrame, states: int = 8, rounds: int = 8) -> Model:
    """Baum-Welch over all texts of ``docs`` (column ``text``). Texts are cut
    into segments for training only. Tasks return expected counts, Spark adds
    them up, and the driver holds nothing but the model."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words, keys = _words(batch.column("text"))
            classes, first = _with_ends(words, (keys & np.uint64(CLASSES - 1)).astype(np.uint16), 0)
            lengths = np.diff(first)
            rows = -(-lengths // SEGMENT)
            row = np.concatenate([[0], np.cumsum(rows)])
            out = np.full(row[-1] * SEGMENT, CLASSES, np.uint16)
            out[np.arange(len(classes)) + np.repeat(row[:-1] * SEGMENT - first[:-1], lengths)] = classes
            yield pa.RecordBatch.from_arrays([pa.array([out.tobytes()], pa.binary())], ["segments"])

    segments = materialize(docs.select("text").mapInArrow(cut, "segments binary"), "lm-segments")
    model = Model.initial(states)
    for _ in range(rounds):
        def expect(batches: Iterator[pa.RecordBatch], model: Model = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(states + states * states + states * CLASSES)
            for batch in batches:
                for data in batch.column("segments"):
                    rows = np.frombuffer(data.as_buffer(), np.uint16).reshape(-1, SEGMENT)
                    for i in range(0, len(rows), 4096):
                        total += expected_counts(model, rows[i : i + 4096])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "count"])

        sums = segments.mapInArrow(expect, "at int, count double").groupBy("at").agg(F.sum("count").alias("count")).toPandas()
        counts = np.zeros(states + states * states + states * CLASSES)
        counts[sums["at"].to_numpy(np.int64)] = sums["count"]
        model = Model.fitted(counts, states)
    return model


def score(docs: DataFrame, held_out: Column, states: int = 8, rounds: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Learn from the rows where ``held_out`` is false and score all rows.

    Blocks of documents send each of their distinct words once to a bucket,
    with its count in training texts; buckets add up the counts and answer in
    the same order. Nothing corpus-sized reaches the driver or one task.

    Returns ``key``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under add-one smoothed counts) and ``score`` (log10
    probability under the model). Null texts count as empty, that is, one end.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    block, buckets = id_blocks(docs, "id", "text")
    blocks = docs.withColumn("block", block)

    def bucket_edges(keys: np.ndarray) -> np.ndarray:
        bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        return np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))

    def sent(table: pa.Table) -> pa.Table:
        words, keys = _words(table["text"].combine_chunks())
        learn = ~table["held_out"].to_numpy()
        keys, at = np.unique(keys, return_inverse=True)
        counts = np.bincount(at, learn[words.text_of], len(keys)).astype("<i8")
        edges = bucket_edges(keys)
        full = np.flatnonzero(np.diff(edges))
        return pa.table({
            "bucket": pa.array(full.astype(np.int32)),
            "block": pa.array(np.full(len(full), table["block"][0].as_py(), np.int32)),
            "keys": pa.array([keys[edges[b] : edges[b + 1]].astype("<u8").tobytes() for b in full], pa.binary()),
            "counts": pa.array([counts[edges[b] : edges[b + 1]].tobytes() for b in full], pa.binary()),
        })

    def added(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, "<u8") for x in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, "<i8") for x in table["counts"].to_pylist()])
        every, at = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(at, counts, len(every))
        classes = (every & np.uint64(CLASSES - 1)).astype(np.int64)
        answers = np.split(totals[at].astype("<i8"), np.cumsum([len(k) for k in keys])[:-1])
        sums = [np.bincount(classes, x, CLASSES).astype(np.int64) for x in (totals, totals > 0)]
        blank = [None] * (len(keys) - 1)
        return pa.table({
            "block": table["block"], "bucket": table["bucket"],
            "totals": pa.array([x.tobytes() for x in answers], pa.binary()),
            "tokens": pa.array([sums[0], *blank], pa.list_(pa.int64())),
            "words": pa.array([sums[1], *blank], pa.list_(pa.int64())),
        })

    packets = blocks.groupBy("block").applyInArrow(sent, "bucket int, block int, keys binary, counts binary")
    answers = materialize(packets.groupBy("bucket").applyInArrow(
        added, "block int, bucket int, totals binary, tokens array<bigint>, words array<bigint>"), "lm-counts")
    sums = answers.where("tokens IS NOT NULL").select(F.posexplode(F.arrays_zip("tokens", "words")).alias("class", "n"))
    by_class = np.zeros((CLASSES, 2))
    for row in sums.groupBy("class").agg(F.sum("n.tokens"), F.sum("n.words")).collect():
        by_class[row[0]] = row[1], row[2]
    ends = docs.where(~F.col("held_out")).count()
    tokens, distinct = int(by_class[:, 0].sum()) + ends, int(by_class[:, 1].sum()) + (ends > 0)
    model = train(docs.where(~F.col("held_out")), states, rounds)

    def scored(table: pa.Table, told: pa.Table) -> pa.Table:
        words, keys = _words(table["text"].combine_chunks())
        _, at = np.unique(keys, return_inverse=True)
        known = [np.frombuffer(x, "<i8") for x in told.sort_by("bucket")["totals"].to_pylist()]
        counts = np.concatenate([np.zeros(0, np.int64), *known])[at]
        classes = (keys & np.uint64(CLASSES - 1)).astype(np.int64)
        total = lambda x: np.bincount(words.text_of, x, words.count)
        n = np.diff(words.first) + 1
        base = total(np.log10(counts + 1.0)) + np.log10(ends + 1.0) - n * np.log10(tokens + distinct + 1.0)
        inside = total(np.log10((counts + 1.0) / (by_class[classes].sum(1) + 1.0)))
        whole, first = _with_ends(words, classes, 0)
        same = lambda x: pa.array(np.full(words.count, x, np.int64))
        return pa.table({
            "id": table["id"], "held_out": table["held_out"], "n_tokens": pa.array(n.astype(np.int64)),
            "n_known": pa.array((total(counts > 0) + (ends > 0)).astype(np.int64)), "train_tokens": same(tokens),
            "base_score": pa.array(base), "score": pa.array(inside + log_likelihood(model, whole, first)),
        })

    kind = docs.schema["id"].dataType.simpleString()
    out = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        scored, f"id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return out.withColumnRenamed("id", key)
