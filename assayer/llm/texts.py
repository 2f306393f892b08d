"""Utilities for processing Arrow text arrays in bounded-size chunks and tokenizing them with NumPy."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct

CHUNK_SIZE = 1 << 20
SPACE = ord(" ")


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so all operators see the same text."""
    return make_valid_utf8(coalesce(column, lit("")))


def wrap_rows(docs: DataFrame, text: str) -> DataFrame:
    """Select the sanitized ``text`` and nest all input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(struct("*").alias("row"), sanitize_text(text).alias("text"))


def unwrap_rows(rows: DataFrame, /, *names: str, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``names`` and ``columns``, replacing existing columns of the same name."""
    columns = {name: col(name) for name in names} | columns
    # Use two selects: in a single one, an expression could resolve to an unwrapped column named like one of its inputs.
    computed = rows.select(
        "row",
        *[column.alias(f"value_{i}") for i, column in enumerate(columns.values())],
    )
    new_cols = {
        name.lower(): computed[f"value_{i}"].alias(name)
        for i, name in enumerate(columns)
    }
    row_cols = [
        new_cols.pop(name.lower(), computed["row"][name].alias(name))
        for name in rows.schema["row"].dataType.names
    ]
    return computed.select(*row_cols, *new_cols.values())


def iter_chunks(values: pa.Array, chunk_size: int = CHUNK_SIZE) -> Iterator[pa.Array]:
    """Yield slices of roughly ``chunk_size`` text bytes or list elements, without splitting a value."""
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    sizes = lengths.fill_null(0).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_size
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    return (
        values[start:stop] for start, stop in pairwise([*chunk_starts, len(values)])
    )


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply ``func`` to chunks of ``column`` in an Arrow UDF. Only that column is sent to the Python workers.

    The UDF is marked nondeterministic only to stop Spark from re-evaluating it for each filter on its result.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, iter_chunks(batch, chunk_size))

    return arrow_udf(process_batches, return_type).asNondeterministic()(column)


def ascii_folding(separators: bytes) -> bytes:
    """Build a ``bytes.translate`` table that lowercases ASCII letters and maps ``separators`` to spaces."""
    return bytes(
        SPACE if byte in separators else byte for byte in bytes(range(256)).lower()
    )


def letter_folding(categories: str = "LM") -> np.ndarray:
    """Build a lookup table that lowercases code points in the Unicode ``categories`` and maps the rest to spaces.

    The default categories are letters and marks.
    """
    characters = map(chr, range(sys.maxunicode + 1))
    folded = (
        ord(char.lower()[0]) if unicodedata.category(char)[0] in categories else SPACE
        for char in characters
    )
    return np.fromiter(folded, np.uint32)


def _concat_texts(texts: pa.Array, lengths: pa.Array) -> tuple[bytes, np.ndarray]:
    content = b" ".join([*texts.cast(pa.large_binary()).to_pylist(), b""])
    return content, np.concatenate([[0], np.cumsum(lengths.to_numpy() + 1)])


def folded_bytes(
    texts: pa.Array, folding_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the translated bytes of all texts, with a space after each text, and the text boundary offsets."""
    content, offsets = _concat_texts(texts, pc.binary_length(texts))
    return np.frombuffer(content.translate(folding_table), np.uint8), offsets


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, with a space after each text, and the text boundary offsets."""
    content, offsets = _concat_texts(texts, pc.utf8_length(texts))
    return np.frombuffer(content.decode().encode("utf-32-le"), np.uint32), offsets


class Words:
    """Space-delimited words of concatenated texts. Text ``i`` contains words ``first[i]:first[i + 1]``."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray) -> None:
        self.symbols, self.offsets = symbols, offsets
        self.inside = symbols != SPACE
        boundaries = np.flatnonzero(np.diff(self.inside, prepend=False))
        self.starts, self.ends = boundaries.reshape(-1, 2).T.copy()
        self.first = np.searchsorted(self.starts, offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, side="right") - 1

    def joined(self) -> tuple[bytes, np.ndarray]:
        """Return all words concatenated with one space after each, and the word boundary offsets in bytes."""
        keep_mask = self.inside.copy()
        keep_mask[self.ends] = True
        byte_offsets = (
            np.concatenate([[0], np.cumsum(self.ends - self.starts + 1)])
            * self.symbols.itemsize
        )
        return self.symbols[keep_mask].tobytes(), byte_offsets

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words as raw bytes and each word's dictionary index."""
        byte_offsets = (
            np.concatenate([[0], np.cumsum(self.ends - self.starts)])
            * self.symbols.itemsize
        )
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(self.symbols[self.inside]),
        ]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(starts[i], starts[i] + counts[i])`` for all ``i`` into one array."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum the rows between consecutive offsets. The last offset must be ``len(values)``. Empty segments sum to 0."""
    non_empty = np.diff(offsets) > 0
    sums = np.zeros((len(non_empty), *values.shape[1:]), dtype)
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
