"""Token counts of the sections of a text, from one encoding of the whole."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.byte_pairs import SPLIT
from outreach.llm.words import pieces

SECTIONS = "array<struct<start:int,end:int,tokens:int>>"


def attributed(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, int]:
    """Tokens per section, and how many cross a boundary. Both arrays hold
    ends in bytes. A token belongs to the section that holds most of its
    bytes, the earliest of equals."""
    token_starts = np.concatenate([[0], token_ends]).astype(np.int64)[:-1]
    first = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_ends, token_ends, side="left")
    owner = first.copy()
    crossing = np.flatnonzero(first != last)
    for i in crossing.tolist():
        cuts = np.concatenate([[token_starts[i]], section_ends[first[i] : last[i]], [token_ends[i]]])
        owner[i] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(section_ends)), len(crossing)


def section_ends(data: np.ndarray) -> np.ndarray:
    stop = np.isin(data, list(b".!?"))
    end = data == ord("\n")
    end[1:] |= stop[:-1] & (data[1:] == ord(" "))
    end[-1:] = True
    return np.flatnonzero(end) + 1


def section_tokens(docs: DataFrame, tokens: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Count the tokens of each sentence of every text.

    A section ends after the white space that follows a full stop, exclamation
    or question mark, and after every line feed. The whole text is encoded
    once, as a model would see it; token spans are then matched with the
    sections. Tokens often start with a space, so many cross a boundary: each
    counts for the section with most of its bytes, the earlier one if equal,
    and the counts add up to those of the text.

    Returns ``key``, ``n_tokens``, ``n_crossing`` (tokens across a boundary)
    and ``sections``: start and end in characters, and tokens, of each section.
    Null and empty texts have no sections.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {t: i for i, t in enumerate(shared.value)}
        codec = tiktoken.Encoding("sections", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        width = np.array([len(t) for t in shared.value], np.int64)
        for batch in pieces(batches):
            totals, crossings, starts, ends, counts, sizes = [], [], [], [], [], [0]
            for value in batch.column("text").to_pylist():
                data = np.frombuffer((value or "").encode(), np.uint8)
                cuts = section_ends(data)
                ids = codec.encode_to_numpy(value or "")
                own, crossing = attributed(np.cumsum(width[ids]), cuts)
                letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)[cuts - 1]])
                totals.append(len(ids))
                crossings.append(crossing)
                starts.append(letters[:-1])
                ends.append(letters[1:])
                counts.append(own)
                sizes.append(sizes[-1] + len(cuts))
            flat = [pa.array(np.concatenate(x).astype(np.int32)) for x in (starts, ends, counts)]
            sections = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.StructArray.from_arrays(flat, ["start", "end", "tokens"]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(totals, pa.int64()), pa.array(crossings, pa.int64()), sections],
                ["id", "n_tokens", "n_crossing", "sections"])

    kind = docs.schema["id"].dataType.simpleString()
    out = docs.mapInArrow(counted, f"id {kind}, n_tokens long, n_crossing long, sections {SECTIONS}")
    return out.withColumnRenamed("id", key)
