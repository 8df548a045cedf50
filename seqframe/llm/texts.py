"""Vectorized word splitting, hashing and character classification over flat NumPy text batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

OTHER, LETTER, NUMBER, BLANK = range(4)
# The code points with Unicode's White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SLICE_BYTES = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def apply_text_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    text_col: Column | str,
    *extra_cols: Column | str,
) -> Column:
    """Apply `kernel` as an Arrow UDF to slices of about 1 MB, without splitting any text."""
    limit_arrow_batches(SparkSession.active())

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for rows in get_batch_slices(columns[0]):
                yield kernel(*(column[rows] for column in columns))

    return arrow_udf(apply, return_type)(make_valid_utf8(text_col), *extra_cols)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Default the Arrow batch limit to 8 MB, since a task holds several copies of each batch."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def get_batch_slices(texts: pa.Array) -> list[slice]:
    """Split a batch into row slices to keep intermediate arrays small."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = [
        *np.flatnonzero(np.diff(ends // _SLICE_BYTES, prepend=-1)),
        len(texts),
    ]
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and boundary offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and offset within that run."""
    run_idx = np.repeat(np.arange(len(lengths)), lengths)
    return run_idx, np.arange(len(run_idx)) - lengths_to_offsets(lengths)[run_idx]


def make_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Words(NamedTuple):
    """Word boundaries for a batch of texts stored in a flat byte buffer.

    Word i is `data[starts[i]:ends[i]]`, and text t has words `bounds[t]` to `bounds[t + 1]`.
    Each text in `data` is terminated by a newline, which the text `offsets` include.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_word_byte: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Words:
        """Split texts into words. `is_word_byte` selects word bytes (default: non-whitespace)."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        data, offsets = flatten_bytes(terminated)
        word_mask = (
            is_word_byte(data)
            if is_word_byte
            else (data != 32) & (data - np.uint8(9) > 4)
        )
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_slices(self.data, self.starts, self.ends)


def enumerate_windows(
    counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sequence index, local start and global start of each window within a sequence."""
    sequence_idx, start = enumerate_runs(np.maximum(counts - width + 1, 0))
    return sequence_idx, start, lengths_to_offsets(counts)[sequence_idx] + start


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every bit affects all others."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte slice. Slices may be any length."""
    lengths = ends - starts
    sums = (
        splitmix64(leading_bytes(data, starts, lengths))
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_slice_idx = np.flatnonzero(lengths > 8)
    run_idx, chunk_idx = enumerate_runs((lengths[long_slice_idx] - 1) // 8)
    slice_idx = long_slice_idx[run_idx]
    byte_offset = 8 * (chunk_idx + 1)
    chunks = leading_bytes(
        data, starts[slice_idx] + byte_offset, lengths[slice_idx] - byte_offset
    )
    np.add.at(
        sums, slice_idx, splitmix64(splitmix64(chunks) + byte_offset.astype(np.uint64))
    )
    return splitmix64(sums)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` items by repeatedly combining narrower windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = splitmix64(hashes[:-step] * _HASH_MULTIPLIER + hashes[step:])
        current_width += step
    return hashes


def decode_code_points(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 into code points and the byte offsets of their boundaries."""
    code_points = np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")
    return code_points, np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def character_classes() -> np.ndarray:
    """Classify every code point as LETTER, NUMBER, BLANK or OTHER using Arrow's Unicode tables."""
    code_points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = unflatten_bytes(data, decode_code_points(data)[1]).cast(
        pa.large_string()
    )
    classes = np.full(0x110000, OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    classes[_WHITESPACE_CODE_POINTS] = BLANK
    return classes


def find_sorted(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up `values` in sorted `keys`, returning each match's index in `values` and in `keys`."""
    positions = np.searchsorted(keys, values)
    match_idx = np.flatnonzero(positions < len(keys))
    match_idx = match_idx[keys[positions[match_idx]] == values[match_idx]]
    return match_idx, positions[match_idx]
