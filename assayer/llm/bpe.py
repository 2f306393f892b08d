"""Byte-level byte-pair encoding (BPE) using a lazily determinised transducer, with streaming decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, re-encoded in isolation, yields
the same two tokens (Berglund and van der Merwe, 2023). The merges therefore define a nondeterministic transducer that
proposes token boundaries and checks each token against the previous one. Its deterministic form tracks all candidates
at once and emits their common prefix. Each state is the buffer of pending bytes, whose size is bounded by the
vocabulary. There are too many states to precompute, so each worker builds only those that its input reaches.

Encoding and decoding both run row by row without a shuffle; only the vocabulary is broadcast.
"""

from __future__ import annotations

import re
import sys
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from assayer.llm.texts import (
    to_list_array,
    map_chunks,
    to_struct_array,
    unwrap_rows,
    wrap_rows,
)
from assayer.llm.utf8 import Utf8StreamDecoder
from assayer.sources.records import share

# Pre-tokenization pattern. English contractions, words, numbers, symbols and whitespace are encoded as separate pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

END = 256
STRIDE = 4096

_MIN_BATCH_SIZE = 32
_TOKEN_ID_DTYPE = np.dtype("<i4")
_BYTES = [bytes([value]) for value in range(256)]
_REPLACEMENT_BYTES = "\N{REPLACEMENT CHARACTER}".encode()


def load_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line. The rank is also the token id."""
    lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
    return {b64decode(token): int(rank) for token, rank in lines}


class _PreTokenizer:
    """Splits text into pieces, treating recently added Unicode letters and numbers as symbols to match tiktoken.

    ``regex`` has newer Unicode tables than tiktoken, so a character counts as alphanumeric only if Arrow agrees.
    """

    def __init__(self, pattern: str) -> None:
        alnum_chars = pa.array(
            regex.findall(r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1))))
        )
        new_chars = "".join(
            alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist()
        )
        self._pattern = regex.compile(pattern)
        self._as_signs = dict.fromkeys(map(ord, new_chars), _REPLACEMENT_BYTES.decode())
        # Matching one range is much faster than listing thousands of characters outside the Basic Multilingual Plane.
        bmp_chars = "".join(char for char in new_chars if ord(char) <= 0xFFFF)
        self._suspect = re.compile(f"[{bmp_chars}\U00010000-\U0010ffff]")

    def __call__(self, text: str) -> list[str]:
        if text.isascii() or self._as_signs.keys().isdisjoint(
            map(ord, self._suspect.findall(text))
        ):
            return self._pattern.findall(text, concurrent=False)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(text.translate(self._as_signs))
        ]


class _LazyCache(dict):
    """A cache that computes entries on first access and is cleared when it reaches capacity."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key):
        if len(self) >= self._capacity:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class Encoder:
    """Encodes text as token ids. ``capacity`` limits the size of each cache and affects only performance."""

    def __init__(
        self,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
        capacity: int = 400_000,
    ) -> None:
        if not all(byte in ranks for byte in _BYTES):
            raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._split = _PreTokenizer(pattern)
        self._ids = {
            token: rank.to_bytes(_TOKEN_ID_DTYPE.itemsize, "little")
            for token, rank in ranks.items()
        }
        self._tokens = {packed_id: token for token, packed_id in self._ids.items()}
        self._vocabulary = pa.record_batch(
            {"token": list(self._ids), "ids": list(self._ids.values())}
        )
        self._unfinished = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._pairs = _LazyCache(self._stay_apart, capacity // 2)
        self._endings = _LazyCache(self._ending, capacity)
        self._moves = _LazyCache(self._move, capacity)

    def encode(self, texts: Iterable[str]) -> pa.ListArray:
        """Encode the texts, processing each distinct piece once. Pieces in the vocabulary map directly to their id."""
        pieces = pa.array([self._split(text) for text in texts], pa.list_(pa.binary()))
        dict_encoded = pieces.values.dictionary_encode()
        vocab_indices = (
            pc.index_in(dict_encoded.dictionary, self._vocabulary["token"])
            .fill_null(-1)
            .to_numpy()
        )
        lookup_indices = np.where(
            vocab_indices < 0,
            len(self._vocabulary) + np.arange(len(vocab_indices)),
            vocab_indices,
        )
        packed_ids = pa.concat_arrays(
            [self._vocabulary["ids"], self._run(dict_encoded.dictionary)]
        ).take(lookup_indices[dict_encoded.indices])
        data, offsets = _flatten_binary_array(packed_ids)
        return to_list_array(
            data.view(_TOKEN_ID_DTYPE),
            offsets[pieces.offsets] // _TOKEN_ID_DTYPE.itemsize,
        )

    def step(self, state: bytes, symbol: int) -> tuple[bytes, bytes]:
        """Consume a byte or a piece's ``END`` and return the emitted packed ids and next state. State starts empty."""
        return (
            (self._endings[state], b"")
            if symbol == END
            else self._moves[state + _BYTES[symbol]]
        )

    def _run(self, pieces: pa.Array) -> pa.Array:
        """Run the transducer on all pieces as a batch; pieces with the same state and symbol share one transition."""
        data, offsets = _flatten_binary_array(pieces)
        symbols = np.insert(data.astype(np.int64), offsets[1:], END)
        bounds = offsets + np.arange(len(offsets))
        outputs = []
        output_indices = np.empty(len(symbols), np.int64)
        positions, states, state_ids = (
            bounds[:-1],
            [b""],
            np.zeros(len(pieces), np.int64),
        )
        while len(positions) > _MIN_BATCH_SIZE:
            transition_keys, transition_indices = np.unique(
                state_ids << 9 | symbols[positions], return_inverse=True
            )
            transitions = [
                self.step(states[key >> 9], key & 511)
                for key in transition_keys.tolist()
            ]
            output_indices[positions] = len(outputs) + transition_indices
            outputs += [emitted for emitted, _ in transitions]
            next_states = pa.array(
                [pending for _, pending in transitions]
            ).dictionary_encode()
            is_active = symbols[positions] != END
            states, state_ids = (
                next_states.dictionary.to_numpy(False).tolist(),
                np.int64(next_states.indices)[transition_indices[is_active]],
            )
            positions = positions[is_active] + 1
        for start, pending in zip(
            positions, [states[state_id] for state_id in state_ids], strict=True
        ):
            remaining = symbols[
                start : bounds[np.searchsorted(bounds, start, "right")]
            ].tolist()
            output_indices[start : start + len(remaining)] = len(outputs) + np.arange(
                len(remaining)
            )
            for symbol in remaining:
                emitted, pending = self.step(pending, symbol)
                outputs.append(emitted)
        emitted, output_offsets = _flatten_binary_array(
            pa.array(outputs, pa.binary()).take(output_indices)
        )
        return _to_binary_array(emitted, output_offsets[bounds])

    def _move(self, pending: bytes) -> tuple[bytes, bytes]:
        """Emit the common id prefix of all candidate encodings, one for each possible start of an incomplete token."""
        candidates = [
            self._endings[pending[:split]]
            for split in range(len(pending) + 1)
            if pending[split:] in self._unfinished
        ]
        low = min(candidates)
        high = max(candidates)
        prefix_len = 0
        while (
            packed_id := low[prefix_len : prefix_len + _TOKEN_ID_DTYPE.itemsize]
        ) and high.startswith(packed_id, prefix_len):
            prefix_len, pending = (
                prefix_len + _TOKEN_ID_DTYPE.itemsize,
                pending[len(self._tokens[packed_id]) :],
            )
        return low[:prefix_len], pending

    def _ending(self, pending: bytes) -> bytes:
        """Encode the pending bytes as the end of a piece. Only one final token is compatible with those before it."""
        for split in range(len(pending)):
            if last_id := self._ids.get(pending[split:]):
                ids = self._endings[pending[:split]] + last_id
                if self._pairs[ids[-2 * _TOKEN_ID_DTYPE.itemsize :]]:
                    return ids
        return b""

    def _stay_apart(self, ids: bytes) -> bool:
        """Check whether one or two tokens are unchanged by re-merging their bytes, lowest rank and leftmost first."""
        tokens = [
            self._tokens[packed_id]
            for packed_id in (
                ids[: _TOKEN_ID_DTYPE.itemsize],
                ids[_TOKEN_ID_DTYPE.itemsize :],
            )
            if packed_id
        ]
        parts = [_BYTES[byte] for byte in b"".join(tokens)]
        ranks = self._ranks
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            index = min(merges)[1]
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return parts == tokens


class Decoder:
    """Decodes token ids to text. Null ids, unknown ids and invalid UTF-8 are replaced with U+FFFD."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens.get(rank, _REPLACEMENT_BYTES) for rank in range(max(tokens) + 2)],
            pa.binary(),
        )

    def stream(self, id_chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the decoded text for each chunk of ids, then flush any buffered bytes. Characters are never split."""
        utf8_decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for ids in id_chunks:
            clamped_ids = np.minimum(
                np.asarray(ids, np.int64).view(np.uint64), unknown_id
            )
            yield utf8_decoder.feed(
                _flatten_binary_array(self._tokens.take(clamped_ids))[0].tobytes()
            )
        yield utf8_decoder.close()

    def decode(self, id_lists: pa.Array, stride: int) -> pa.Array:
        """Decode each list of ids to text, streaming ``stride`` ids at a time."""
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        rows = np.split(id_lists.flatten().fill_null(-1).to_numpy(), end_offsets[:-1])
        chunked_rows = (
            [row[start : start + stride] for start in range(0, len(row), stride)]
            for row in rows
        )
        return pa.array(
            ["".join(self.stream(id_chunks)) for id_chunks in chunked_rows], pa.string()
        )


def encode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add or replace ``token_ids``. Null and empty texts yield no ids, and special tokens are encoded as plain text.

    The ids are an array or, with ``packed``, little-endian 32-bit integers as used in training shards. With
    ``round_trip``, the same worker also decodes them into a ``decoded`` column.
    """
    broadcast_codec = share(df.sparkSession, (Encoder(ranks, pattern), Decoder(ranks)))

    def encode_chunk(texts: pa.Array) -> pa.Array:
        encoder, decoder = broadcast_codec.value
        ids = encoder.encode(texts.to_pylist())
        decoded = (
            decoder.decode(ids, STRIDE)
            if round_trip
            else pa.nulls(len(ids), pa.string())
        )
        if packed:
            ids = _to_binary_array(
                ids.values.to_numpy().astype(_TOKEN_ID_DTYPE),
                ids.offsets.to_numpy() * _TOKEN_ID_DTYPE.itemsize,
            )
        return to_struct_array(ids=ids, decoded=decoded)

    return_type = (
        f"struct<ids: {'binary' if packed else 'array<int>'}, decoded: string>"
    )
    encoded_df = wrap_rows(df, text_col).withColumn(
        "coded", map_chunks(encode_chunk, col("text"), return_type, 1 << 21)
    )
    return unwrap_rows(
        encoded_df,
        token_ids=col("coded.ids"),
        **({"decoded": col("coded.decoded")} if round_trip else {}),
    )


def decode(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    ids_col: str = "token_ids",
    stride: int = STRIDE,
) -> DataFrame:
    """Add or replace ``decoded`` by decoding an array of ids, ``stride`` at a time. A null array decodes to ''."""
    broadcast_decoder = share(df.sparkSession, Decoder(ranks))
    return df.withColumn(
        "decoded",
        map_chunks(
            lambda chunk: broadcast_decoder.value.decode(chunk, stride),
            col(ids_col),
            "string",
        ),
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def _flatten_binary_array(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offsets buffers of a binary array. The array must not be a slice of another."""
    offsets = np.frombuffer(array.buffers()[1], np.int32, len(array) + 1)
    return np.frombuffer(array.buffers()[2] or b"", np.uint8, offsets[-1]), offsets
