"""Files of token ids, compressed by a grammar of frequent pairs.

A shard holds the ids of consecutive documents. Its bytes are, little-endian:

    4 bytes    "IDS1"
    3 x u32    documents, rules, symbols
    u16s       how many rounds, and the rules of each
    u16 pairs  the two symbols that each rule stands for
    u32        expansion length of each rule
    u32        where each document ends, in symbols
    u32        where each document ends, in ids
    u16        the symbols

Symbols below ``FIRST_RULE`` are ids. No rule crosses documents, so one document
is read by expanding its own symbols alone.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import Split

from outreach.llm.words import id_blocks, text_parts

MAGIC = b"IDS1"
FIRST_RULE = 50_257
MOST_SYMBOLS = 1 << 16
LEAST = 5  # a rule takes as many bytes as four replacements save
CELLS = 1 << 20
LINES = 256  # parts that the library gets at once
REMEMBERED = 800_000  # parts of texts that a worker keeps with their ids
# How byte-level vocabularies write bytes: visible Latin-1 characters stand for
# themselves, all others for characters from U+0100 on.
_VISIBLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [b for b in range(256) if b not in _VISIBLE]
BYTE_LETTERS = "".join(chr(b if b in _VISIBLE else 0x100 + _OTHERS.index(b)) for b in range(256))
LINE_END = BYTE_LETTERS[0x0A]


class PartEncoder:
    """Encodes whole texts with the tokenizers library, each distinct part once.

    Byte-level tokenizers with the usual split pattern never join across the
    cuts of :func:`text_parts`. Other tokenizers get each text in one piece.
    """

    SINGLE = re.compile(rb" ?(?:(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF]|[\xC4-\xC8\xD0\xD1][\x80-\xBF])+|[0-9]+|[!-&(-/:-@\[-`{-~]+)")  # parts that the split pattern leaves whole

    def __init__(self, tokenizer: str):
        self.tokenizer = tokenizer
        about = json.loads(tokenizer)
        split = about.get("pre_tokenizer") or {}
        self.apart = (
            split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
            and not about.get("normalizer") and all(t["special"] for t in about.get("added_tokens", ())))
        self.codec = None

    def _prepare(self) -> None:
        """What each worker builds for itself."""
        if self.codec is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            self.codec = Tokenizer.from_str(self.tokenizer)
            self.codec.encode_special_tokens = True
            self.codec.no_truncation()
            self.codec.no_padding()
            self.known: dict[bytes, bytes] = {}
            self.by_line = Tokenizer.from_str(self.tokenizer)
            self.by_line.no_truncation()
            self.by_line.no_padding()
            self.by_line.pre_tokenizer = Split(LINE_END, "isolated")
            self.line_end = self.by_line.encode(LINE_END, add_special_tokens=False).ids

    @staticmethod
    def _whole(codec: Tokenizer, texts: list[str]) -> list[bytes]:
        found = codec.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _learn(self, fresh: list[bytes]) -> None:
        """Encode parts not met before. Those that the split pattern leaves
        whole go to the library many at a time, a line to each; a line end comes
        back as an id of its own, which no such part contains."""
        single = self.SINGLE.fullmatch if len(self.line_end) == 1 else lambda x: None
        lines, others = [], []
        for x in fresh:
            (lines if single(x) else others).append(x)
        self.known.update(zip(others, self._whole(self.codec, [x.decode() for x in others])))
        groups = [lines[a : a + LINES] for a in range(0, len(lines), LINES)]
        joined = [charmap_decode(b"\n".join([*some, b""]), "strict", BYTE_LETTERS)[0] for some in groups]
        for some, ids in zip(groups, self._whole(self.by_line, joined)):
            stops = (np.flatnonzero(np.frombuffer(ids, np.uint32) == self.line_end[0]) * 4).tolist()
            self.known.update((x, ids[a:b]) for x, a, b in zip(some, [0, *(i + 4 for i in stops)], stops))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text ends in them."""
        self._prepare()
        if not self.apart:
            found = self._whole(self.codec, [x or "" for x in texts.to_pylist()])
            return np.frombuffer(b"".join(found), np.uint32), np.cumsum([len(x) // 4 for x in found], dtype=np.int64)
        parts, first = text_parts(texts)
        if not len(parts):
            return np.zeros(0, np.uint32), np.zeros(len(texts), np.int64)
        coded = parts.dictionary_encode()
        edges = np.frombuffer(coded.dictionary.buffers()[1], np.int64, len(coded.dictionary) + 1).tolist()
        letters = coded.dictionary.buffers()[2].to_pybytes()
        distinct = [letters[a:b] for a, b in zip(edges, edges[1:])]
        fresh = [x for x in distinct if x not in self.known]
        if len(self.known) + len(fresh) > REMEMBERED:
            self.known = {x: self.known[x] for x in distinct if x in self.known}
        self._learn(fresh)
        found = list(map(self.known.__getitem__, distinct))
        edges = np.cumsum([0, *map(len, found)], dtype=np.int64)
        ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(found), [None, pa.py_buffer(edges), pa.py_buffer(b"".join(found))]).take(coded.indices)
        places = np.frombuffer(ids.buffers()[1], np.int64, len(ids) + 1) // 4
        return np.frombuffer(ids.buffers()[2], np.uint32, int(places[-1])), places[first[1:]]


def _cells(pairs: np.ndarray) -> np.ndarray:
    """Where pairs of symbols are counted; rare pairs may share a cell."""
    return ((pairs * np.uint32(0x9E3779B1)) >> np.uint32(12)).astype(np.int64)


def compress(ids: np.ndarray, ends: np.ndarray) -> bytes:
    """Replace frequent neighbours by new symbols, until no pair pays for its
    rule or no symbol is left.

    Each round takes the pairs that occur at least a quarter as often as its
    most frequent one. ``ends`` says where documents end in ``ids``.
    """
    symbols, stops, rules, sizes, rounds = ids.astype(np.uint32), ends.astype(np.int64), [], [], []
    lengths = np.ones(MOST_SYMBOLS, np.int64)
    most = len(symbols)
    while True:
        room = MOST_SYMBOLS - FIRST_RULE - sum(rounds)
        if len(symbols) < 2 or not room:
            break
        pair = (symbols[:-1] << np.uint32(16)) | symbols[1:]
        cell = _cells(pair)
        cell[stops[:-1][(stops[:-1] > 0) & (stops[:-1] < len(symbols))] - 1] = CELLS
        often = np.bincount(cell, minlength=CELLS + 1)
        often[CELLS] = 0
        least = max(LEAST, min(most, int(often.max())) // 4)
        at = np.flatnonzero((often >= least)[cell])
        pair, cell = pair[at], cell[at]
        found, times = np.unique(pair, return_counts=True)
        found = found[np.argsort(-times, kind="stable")][: min(room, np.count_nonzero(times >= least))]
        if not len(found):
            if least == LEAST:
                break
            most = least  # only cells that several pairs share were as full
            continue
        # Of pairs that share a cell the most frequent goes first, the others in a later round.
        found = found[np.sort(np.unique(_cells(found), return_index=True)[1])]
        place = np.full(CELLS + 1, -1, np.int64)
        place[_cells(found)] = np.arange(len(found))
        which = place[cell]
        hit = (which >= 0) & (found[which] == pair)
        at, new = at[hit], FIRST_RULE + sum(rounds) + which[hit]
        run = np.ones(len(at), bool)
        run[1:] = np.diff(at) > 1
        begin = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
        take = (np.arange(len(at)) - begin) % 2 == 0  # of overlapping pairs every other one
        left, right = (found >> np.uint32(16)).astype(np.int64), (found & np.uint32(0xFFFF)).astype(np.int64)
        sizes.append(lengths[left] + lengths[right])
        lengths[FIRST_RULE + sum(rounds) :][: len(found)] = sizes[-1]
        rules.append(np.stack([left, right], 1).astype("<u2"))
        rounds.append(len(found))
        symbols[at[take]] = new[take]
        keep = np.ones(len(symbols), bool)
        keep[at[take] + 1] = False
        stops = np.concatenate([[0], np.cumsum(keep)])[stops]
        symbols = symbols[keep]
    parts = [MAGIC, np.array([len(ends), sum(rounds), len(symbols)], "<u4"), np.array([len(rounds), *rounds], "<u2")]
    parts += [*rules, *(s.astype("<u4") for s in sizes), stops.astype("<u4"), ends.astype("<u4"), symbols.astype("<u2")]
    return b"".join(x if isinstance(x, bytes) else x.tobytes() for x in parts)


class Shard:
    """Reads one shard; :meth:`document` decodes a single document."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a shard of token ids")
        at = 4

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(data, kind, count, at)
            at += out.nbytes
            return out

        documents, rules, symbols = take("<u4", 3).tolist()
        self.rounds = take("<u2", int(take("<u2", 1)[0])).astype(np.int64)
        self.pairs = take("<u2", 2 * rules).reshape(-1, 2)
        self.lengths = take("<u4", rules)
        self.stops, self.ends = take("<u4", documents), take("<u4", documents)
        self.symbols = take("<u2", symbols)

    def expanded(self, symbols: np.ndarray) -> np.ndarray:
        """Undo the rounds, last first."""
        for last in range(len(self.rounds), 0, -1):
            first = FIRST_RULE + int(self.rounds[: last - 1].sum())
            rule = symbols >= first
            at = np.flatnonzero(rule) + np.arange(np.count_nonzero(rule))
            pairs = self.pairs[symbols[rule].astype(np.int64) - FIRST_RULE]
            symbols = np.repeat(symbols, rule + 1)
            symbols[at], symbols[at + 1] = pairs[:, 0], pairs[:, 1]
        return symbols.astype("<u4")

    def document(self, i: int) -> np.ndarray:
        return self.expanded(self.symbols[self.stops[i - 1] if i else 0 : self.stops[i]])

    def documents(self) -> list[np.ndarray]:
        return np.split(self.expanded(self.symbols), self.ends[:-1]) if len(self.ends) else []


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end: int = 0, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append the id ``end``, and write shards in ascending
    order of ``key`` as Parquet rows (``shard``, ``keys``, ``n_ids``, ``data``).

    ``tokenizer`` is a tokenizers JSON file, by default ``byte_bpe_50k.json`` in
    the folder that TOKENIZER_DIR names. Null texts are empty, null keys come
    first, and rows that share a key follow the order of their texts.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(PartEncoder(file.read()))
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    block, _ = id_blocks(docs, "id", "text")

    def shard(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")], null_placement="at_start")
        ids, ends = shared.value.encode(pa.concat_arrays(table["text"].cast(pa.large_string()).chunks))
        ids, ends = np.insert(ids, ends, end), ends + np.arange(1, len(ends) + 1)
        return pa.table({
            "shard": table["block"][:1], "keys": pa.array([table["id"].to_pylist()], pa.list_(table["id"].type)),
            "n_ids": pa.array([int(ends[-1])], pa.int64()), "data": pa.array([compress(ids, ends)], pa.binary()),
        })

    kind = docs.schema["id"].dataType.simpleString()
    docs.withColumn("block", block).groupBy("block").applyInArrow(
        shard, f"shard int, keys array<{kind}>, n_ids long, data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every document of the files: ``key``, ``start`` (ids of all documents
    before it) and ``ids``, little-endian unsigned 32-bit integers."""
    shards = spark.read.parquet(path)
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = shards.select("shard", before.alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1)
                found = Shard(row.column("data")[0].as_py())
                start = row.column("start")[0].as_py() + np.concatenate([[0], found.ends[:-1]]).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [row.column("keys").flatten(), pa.array(start), pa.array([x.tobytes() for x in found.documents()], pa.binary())],
                    ["id", "start", "ids"])

    kind = shards.schema["keys"].dataType.elementType.simpleString()
    return shards.join(starts, "shard").select("keys", "data", "start").mapInArrow(read, f"id {kind}, start long, ids binary").withColumnRenamed("id", key)
