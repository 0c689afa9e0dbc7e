"""SentencePiece encoding and decoding for vocabularies of the merge type.

Texts are normalised and cut where no entry of the vocabulary can reach across.
For each distinct part, an agenda holds all neighbours that can be joined. The
pair with the best score is joined first, the leftmost of equals, until the
agenda is empty. What is left and not in the vocabulary is spelled in bytes.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from outreach.llm.words import pieces

SPACE = "▁"  # stands for a space in the vocabulary
SHORT = 48  # characters up to which parts are joined together, one pair each at a time
NONE = 1 << 40  # the place of neighbours that can't be joined
BATCH_BYTES = 8_000_000
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def read_model(path: str | None = None) -> bytes:
    """A model file; the default is ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


class PieceCodec:
    """Encodes with one model. The library normalises, decodes and checks.

    A symbol is a vocabulary id, or the size of the vocabulary plus the code
    point of a character that the vocabulary lacks.
    """

    def __init__(self, model: bytes):
        self.library = library = SentencePieceProcessor(model_proto=model)
        self.size = library.get_piece_size()
        self.bytes = np.array([i for i in range(self.size) if library.is_byte(i)], np.int64)
        if len(self.bytes) != 256:
            raise ValueError("the vocabulary must be able to spell any byte")
        ids = {library.id_to_piece(i): i for i in range(self.size) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        self.symbol_of = self.size + np.arange(0x110000)
        for x in filter(lambda x: len(x) == 1, ids):
            self.symbol_of[ord(x)] = ids[x]
        self.base = self.size + 0x110000
        places = np.unique([-library.get_score(i) for i in range(self.size)], return_inverse=True)[1]  # equal scores share a place
        symbol = lambda x: ids.get(x, self.size + ord(x) if len(x) == 1 else None)
        pairs = sorted((a * self.base + b, places[i], i) for x, i in ids.items() for at in range(1, len(x))
                       if (a := symbol(x[:at])) is not None and (b := symbol(x[at:])) is not None)
        self.pairs, self.places, self.joined = np.array(pairs, np.int64).T.copy()
        # Texts are cut before a space, and between A to Z and a mark, digit or
        # control character, unless an entry of the vocabulary reaches across.
        across = re.compile(f"[^{SPACE}]{SPACE}|[A-Za-z](?![A-Za-z])[\\x00-\\x7F]")
        self.closed = not any(map(across.search, ids))
        self.prefix = library.normalize("a").startswith(SPACE)

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place in the agenda and joined symbol of each pair."""
        pair = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.places[at], NONE), self.joined[at]

    def _short(self, symbol: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Join the symbols of many parts. Each round takes the best entry of
        every part's agenda; parts with an empty agenda are done."""
        done = []
        place, into = np.full(len(symbol), NONE), np.zeros(len(symbol), np.int64)
        fresh = np.flatnonzero(part[1:] == part[:-1])
        while len(symbol):
            place[fresh], into[fresh] = self._look_up(symbol[fresh], symbol[fresh + 1])
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            best = np.repeat(np.minimum.reduceat(place, starts), np.diff(starts, append=len(part)))
            keep = best < NONE
            done.append((symbol[~keep], part[~keep]))
            at = np.flatnonzero(keep & (place == best))
            at = at[np.diff(part[at], prepend=-1) > 0]
            symbol[at] = into[at]
            place[at] = place[at + 1]  # the end of a part stays one
            keep[at + 1] = False
            at = (np.cumsum(keep) - 1)[at]
            symbol, part, place, into = symbol[keep], part[keep], place[keep], into[keep]
            after = at[at + 1 < len(part)]
            after = after[part[after] == part[after + 1]]
            before = at[at > 0] - 1
            fresh = np.concatenate([after, before[part[before] == part[before + 1]]])
        symbol, part = (np.concatenate(x) for x in zip(*done)) if done else (symbol, part)
        order = np.argsort(part, kind="stable")
        return symbol[order], part[order]

    def _long(self, symbols: list[int]) -> list[int]:
        """Join the symbols of one part with a heap as its agenda. ``after`` and
        ``before`` link symbols; an entry whose symbols have changed is void."""
        n = len(symbols)
        after, before = [*range(1, n), -1], list(range(-1, n - 1))
        place, into = (x.tolist() for x in self._look_up(np.array(symbols[:-1]), np.array(symbols[1:])))
        agenda = [(p, i, symbols[i], symbols[i + 1], j) for i, (p, j) in enumerate(zip(place, into)) if p < NONE]
        heapify(agenda)
        while agenda:
            _, i, left, right, joined = heappop(agenda)
            next_ = after[i]
            if symbols[i] != left or next_ < 0 or symbols[next_] != right:
                continue
            symbols[i], symbols[next_] = joined, -1
            after[i] = after[next_]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0:
                    pair = symbols[a] * self.base + symbols[b]
                    at = int(np.searchsorted(self.pairs, pair))
                    if at < len(self.pairs) and self.pairs[at] == pair:
                        heappush(agenda, (int(self.places[at]), a, symbols[a], symbols[b], int(self.joined[at])))
        return [x for x in symbols if x >= 0]

    def merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all parts in one array, and where each part's begin."""
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        symbol = self.symbol_of[np.frombuffer("".join(parts).encode("utf-32-le"), "<u4")]
        part = np.repeat(np.arange(len(parts)), sizes)
        short = sizes[part] <= SHORT
        found = [self._short(symbol[short], part[short])]
        ends = np.cumsum(sizes)
        for i in np.flatnonzero(sizes > SHORT).tolist():
            own = np.array(self._long(symbol[ends[i] - sizes[i] : ends[i]].tolist()))
            found.append((own, np.full(len(own), i)))
        symbol, part = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(part, kind="stable")
        symbol, part = symbol[order], part[order]

        width = np.where(symbol < self.size, 1, 1 + sum((symbol - self.size >= least).astype(np.int64) for least in (0x80, 0x800, 0x10000)))
        ids, starts = np.repeat(symbol, width), np.cumsum(width) - width
        for i in np.flatnonzero(symbol >= self.size).tolist():
            ids[starts[i] : starts[i] + width[i]] = self.bytes[list(chr(symbol[i] - self.size).encode())]
        return ids, np.concatenate([[0], np.cumsum(np.bincount(part, width, len(parts)))]).astype(np.int64)

    def check(self, parts: list[str], ids: np.ndarray, starts: np.ndarray) -> None:
        """Compare the ids of all parts with those of the library. As it may put
        a space before a text, parts are encoded after a letter."""
        if self.closed:
            texts, skip = ["a" + x.replace(SPACE, " ") for x in parts], len(self.library.encode("a"))
        else:
            texts, skip = [x[self.prefix :].replace(SPACE, " ") for x in parts], 0
        theirs = [x[skip:] for x in self.library.encode(texts, num_threads=1)]
        sizes = np.fromiter(map(len, theirs), np.int64, len(theirs))
        if not np.array_equal(sizes, np.diff(starts)) or not np.array_equal(np.fromiter(chain.from_iterable(theirs), np.int64), ids):
            raise ValueError("the ids differ from the library's: is the vocabulary of another type?")

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text."""
        whole = pa.array(self.library.normalize(texts), pa.large_string())
        offsets = np.frombuffer(whole.buffers()[1], np.int64, len(whole) + 1)
        letters = np.frombuffer(whole.buffers()[2] or b"", np.uint8, int(offsets[-1]))
        edge = np.zeros(len(letters) + 1, bool)
        edge[offsets] = True
        if self.closed:
            a, b, c = SPACE.encode()
            space = np.zeros(len(letters) + 3, bool)
            space[3:-2] = (letters[:-2] == a) & (letters[1:-1] == b) & (letters[2:] == c)  # three places later
            edge[:-1] |= space[3:] & ~space[:-3]
            letter = np.isin(letters, np.frombuffer(LETTERS, np.uint8))
            edge[1:-1] |= letter[:-1] & ~letter[1:] & (letters[1:] < 0x80)
        cuts = np.flatnonzero(edge)
        coded = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts), whole.buffers()[2]]).dictionary_encode()
        parts, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        ids, starts = self.merge(parts)
        self.check(parts, ids, starts)
        sizes = np.diff(starts)[code]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(starts[code] - ends[:-1], sizes) + np.arange(ends[-1])
        return pa.ListArray.from_arrays(pa.array(ends[np.searchsorted(cuts, offsets)].astype(np.int32)), pa.array(ids[places].astype(np.int32)))


def encode(docs: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (array of int) and ``decoded``, the text that the library
    makes of these ids, for every row; null and empty texts have no ids.

    In every batch, the ids of all distinct parts are compared with the
    library's. A difference, which a vocabulary of another type would cause,
    ends the job with an error.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(shared.value)
        for batch in pieces(batches, size=BATCH_BYTES):
            ids = codec.encode([x or "" for x in batch.column("text").to_pylist()])
            flat, ends = ids.values.to_numpy().tolist(), ids.offsets.to_pylist()
            decoded = codec.library.decode([flat[a:b] for a, b in zip(ends, ends[1:])], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids, pa.array(decoded, pa.string())], ["id", "ids", "decoded"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encoded, f"id {kind}, ids array<int>, decoded string").withColumnRenamed("id", key)
