"""A quality classifier on hashed word and character n-gram vectors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from outreach.llm.words import Words, mixed, pieces

BUCKETS = 1 << 16
SAME_WORD = BUCKETS  # a word that repeats the one before it
SAMPLE_TEXTS = 4_000
PIECE = 400_000  # bytes of text at once; each byte gives two features


def features(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature ids and the text of each: every word, word pair, and three-
    and four-letter sequence, hashed; letters keep their case."""
    hashes = words.hashes()
    at, pairs = words.runs(hashes, 2)
    pairs = np.where(hashes[at] == hashes[at + 1], SAME_WORD, pairs % np.uint64(BUCKETS)).astype(np.int64)
    letters = words.buffer.astype(np.uint32)
    text = np.repeat(np.arange(words.count), np.diff(words.text_starts))
    ids, of = [(hashes % np.uint64(BUCKETS)).astype(np.int64), pairs], [words.text_of, words.text_of[at]]
    for size in (3, 4):
        last = len(letters) - size + 1
        if last > 0:
            code = np.zeros(last, np.uint32)
            for i in range(size):
                code = (code << np.uint32(8)) | letters[i : i + last]
            inside = text[:last] == text[size - 1 :]
            code = (code * np.uint32(2654435761 + 2 * size)) >> np.uint32(16)
            ids.append(code[inside].astype(np.int64))
            of.append(text[:last][inside])
    return np.concatenate(ids), np.concatenate(of)


@dataclass
class Classifier:
    """Softmax over averaged vectors. As the average is linear, each feature's
    vector is stored as what it adds to the score of label 1."""

    weight: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        ids, of = features(words)
        total = np.bincount(of, self.weight[ids], words.count)
        average = total / np.maximum(1, np.bincount(of, minlength=words.count))
        return 1 / (1 + np.exp(-(average + self.bias)))


def fit(rows: list[tuple[np.ndarray, np.ndarray, int]], size: int = 8, rounds: int = 8, rate: float = 0.5, seed: int = 1) -> Classifier:
    """Stochastic gradient descent over texts given as feature ids, their
    shares of the text, and the label (0 or 1)."""
    if not rows:
        return Classifier(np.zeros(BUCKETS + 1), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS + 1, size))
    output, bias = random.normal(0, 0.1, (size, 2)), np.zeros(2)
    steps, done = rounds * max(1, len(rows)), 0
    for _ in range(rounds):
        for i in random.permutation(len(rows)):
            ids, share, label = rows[i]
            hidden = share @ vectors[ids]
            odds = hidden @ output + bias
            wrong = np.exp(odds - odds.max())
            wrong /= wrong.sum()
            wrong[label] -= 1
            step = rate * (1 - done / steps)
            back = output @ wrong
            output -= step * np.outer(hidden, wrong)
            bias -= 0.1 * step * wrong
            vectors[ids] -= (step * share.max() ** -0.5) * np.outer(share, back)
            done += 1
    return Classifier(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def train(docs: DataFrame, labels: DataFrame, held_out: Column, label: str = "quality", key: str = "doc_id", text: str = "text",
          sample: int = SAMPLE_TEXTS) -> Classifier:
    """Fit on at most ``sample`` labelled documents outside ``held_out``, the
    ones with the lowest hash of their id. Null labels and ids are left out;
    without any label, every text scores one half."""
    chosen = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & ~held_out).select(
        F.col(key).alias("_id"), F.col(label).cast("int").alias("_label"))
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample)
    texts = docs.join(F.broadcast(chosen), docs[key] == chosen["_id"]).select(F.col("_id").alias("id"), F.col(text).alias("text"), F.col("_label").alias("label"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, size=PIECE):
            ids, of = features(Words(batch.column("text")))
            pair, times = np.unique(of * (BUCKETS + 1) + ids, return_counts=True)
            edges = np.searchsorted(pair, np.arange(len(batch) + 1) * (BUCKETS + 1))
            ids, out = (pair % (BUCKETS + 1)).astype("<i4"), []
            for a, b in zip(edges, edges[1:]):
                share = (times[a:b] / max(1, times[a:b].sum())).astype("<f4")
                out.append((ids[a:b].tobytes(), share.tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([x for x, _ in out], pa.binary()), pa.array([x for _, x in out], pa.binary()), batch.column("label")],
                ["id", "ids", "share", "label"])

    kind = texts.schema["id"].dataType.simpleString()
    found = texts.mapInArrow(counted, f"id {kind}, ids binary, share binary, label int").collect()
    rows = [(np.frombuffer(r["ids"], "<i4"), np.frombuffer(r["share"], "<f4"), int(r["label"] > 0)) for r in sorted(found, key=lambda r: (r["id"], r["ids"])) if r["ids"]]
    return fit(rows)


def score(docs: DataFrame, model: Classifier, text: str = "text", name: str = "score") -> DataFrame:
    """Add column ``name``, the probability of label 1, to every row. Null and empty
    texts have no features and get the score of the bias alone."""
    weights = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [weights.value.scores(part.column("text")) for part in pieces(iter([batch]), size=PIECE)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(name, scored(F.col(text)))
