"""Fill-in-the-middle training texts, made and undone by rotating blocks.

A text is cut into prefix, middle and suffix. Each part gets a mark before it,
and one rotation of the marked text puts the parts in the order of its form:

    psm    <P> prefix <S> suffix <M> middle
    spm    <S> suffix <P> prefix <M> middle
    plain  the text as it is

A rotation exchanges two neighbouring blocks by reversing each of them and then
both together, so it needs no second buffer and its inverse is another rotation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from outreach.llm.words import Words, pieces

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"


def rotate(buffer: bytearray, start: int, cut: int) -> None:
    """Exchange ``buffer[start:cut]`` and ``buffer[cut:]`` in place."""
    view = np.frombuffer(buffer, np.uint8)
    for block in (view[start:cut], view[cut:], view[start:]):
        block[:] = block[::-1]


def arrange(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The text cut at two byte offsets, marked, and put in the order of ``form``."""
    buffer = bytearray(text)
    for at, mark in ((second, SUFFIX), (first, MIDDLE), (0, PREFIX)):
        buffer[at:at] = mark
    middle, suffix = first + len(PREFIX), second + len(PREFIX) + len(MIDDLE)
    if form == "psm":
        rotate(buffer, middle, suffix)
    else:
        rotate(buffer, 0, suffix)
    return buffer


def restored(output: bytes, form: str) -> bytes:
    """The text that :func:`arrange` made ``output`` from."""
    if form == "plain":
        return output
    buffer = bytearray(output)
    if form == "psm":
        rotate(buffer, buffer.index(SUFFIX), buffer.index(MIDDLE))
    else:
        rotate(buffer, 0, buffer.index(PREFIX))
    for mark in (SUFFIX, MIDDLE, PREFIX):
        at = buffer.index(mark)
        del buffer[at : at + len(mark)]
    return bytes(buffer)


def _draws(key: object, seed: int) -> list[int]:
    """Four numbers that depend on the seed and the row's key only."""
    digest = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]


def _characters(part: np.ndarray) -> int:
    return int(np.count_nonzero((part & 0xC0) != 0x80))


def transform(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50, spm: int = 80) -> DataFrame:
    """Rearrange ``share`` percent of the texts, ``spm`` percent of these as
    suffix, prefix, middle and the others as prefix, suffix, middle.

    Cuts lie between tokens, which are words with the white space before them
    (or white space at the end). Cuts and form depend on ``seed`` and ``key``
    alone, so rows that share a key are cut alike if their texts are equal.
    Texts that hold a mark stay plain, and so do null texts, which count as
    empty. Returns ``key``, ``n`` (tokens), ``form``, the characters of prefix
    and middle (null for plain texts) and ``output``.
    """
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def arranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = Words(batch.column("text"))
            rows = [_arranged(words, i, _draws(row_key, seed), share, spm) for i, row_key in enumerate(batch.column("id").to_pylist())]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()),
                 pa.array(middle, pa.int64()), pa.array(output, pa.binary()).cast(pa.string())],
                ["id", "n", "form", "prefix_chars", "middle_chars", "output"])

    kind = docs.schema["id"].dataType.simpleString()
    fields = f"id {kind}, n long, form string, prefix_chars long, middle_chars long, output string"
    return docs.mapInArrow(arranged, fields).withColumnRenamed("id", key)


def _arranged(words: Words, i: int, draws: list[int], share: int, spm: int) -> tuple:
    begin, end = int(words.text_starts[i]), int(words.text_starts[i + 1]) - 1  # without the line feed that closes a text
    ends = words.ends[words.first[i] : words.first[i + 1]]
    trailing = end > (int(ends[-1]) if len(ends) else begin)
    n = len(ends) + trailing
    content = words.buffer[begin:end]
    text = content.tobytes()
    if n == 0 or draws[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    form = "spm" if draws[3] % 100 < spm else "psm"
    first, second = (0 if k == 0 else int(ends[k - 1]) - begin if k <= len(ends) else len(text) for k in sorted(x % (n + 1) for x in draws[:2]))
    return n, form, _characters(content[:first]), _characters(content[first:second]), bytes(arrange(text, first, second, form))


def restore(arranged: DataFrame) -> DataFrame:
    """Add ``restored``, the text that ``output`` and ``form`` stand for."""
    if "restored" in arranged.columns:
        raise ValueError("the table already has a column named restored")
    names = arranged.columns

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "output"):
            texts = [restored(x, form) for x, form in zip(pc.cast(batch.column("output"), pa.binary()).to_pylist(), batch.column("form").to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary()).cast(pa.string())], [*names, "restored"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in arranged.schema)
    return arranged.mapInArrow(rebuilt, f"{fields}, restored string")
