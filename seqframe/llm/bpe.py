"""Byte-level BPE encoding and decoding, in one pass without a shuffle."""

from __future__ import annotations

import base64
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from seqframe.llm.pretokenize import Pretokenizer
from seqframe.llm.texts import (
    unflatten_bytes,
    find_sorted,
    flatten_bytes,
    lengths_to_offsets,
    apply_text_kernel,
    make_struct_array,
)
from seqframe.operators.arrow import to_list_array

_NO_TOKEN = (1 << 31) - 1
_SHORT_PIECE_BYTES = 48
_CACHE_BYTES = 2 << 20


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a `tokens` struct column with each text's token `ids` and their starting byte `offsets`.

    The ids match tiktoken's output without special tokens. Null and empty texts produce no tokens,
    and invalid UTF-8 is read as U+FFFD. Rows are encoded independently, so duplicates are kept.
    All input columns are preserved except an existing `tokens` column. Texts are never truncated.
    """
    encoder = _Encoder(vocabulary)
    tokens = apply_text_kernel(
        encoder.encode, "ids array<int>, offsets array<int>", "text"
    )
    return docs.withColumn("tokens", tokens)


def decode_tokens(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. A null list produces empty bytes; an unknown id fails the job."""

    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return arrow_udf(decode, "binary")(ids)


class Vocabulary:
    """Ranked BPE tokens. The adjacent pair whose concatenation has the lowest rank merges first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.ranks = ranks
        self.tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self.lengths = np.diff(flatten_bytes(self.tokens)[1])
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self._pairs, self._merged = np.array(merges, np.int64).reshape(-1, 2).T.copy()

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        """Read a local rank file with a Base64-encoded token and its rank on each line."""
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        tokens = self.tokens.take(id_lists.flatten())
        if tokens.null_count:
            raise ValueError("a token id is null or not in the vocabulary")
        data, offsets = flatten_bytes(tokens)
        list_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        return unflatten_bytes(data, offsets[list_offsets]).cast(pa.binary())

    def merge(self, pieces: pa.Array) -> pa.ListArray:
        """Apply BPE merges and return the token ids for each piece."""
        is_long = pc.binary_length(pieces).to_numpy() > _SHORT_PIECE_BYTES
        long_ids = [
            self._merge_long(piece) for piece in pieces.filter(is_long).to_pylist()
        ]
        merged = [
            self._merge_short(pieces.filter(~is_long)),
            pa.array(long_ids, pa.list_(pa.int32())),
        ]
        return pa.concat_arrays(merged).take(
            np.argsort(np.argsort(is_long, stable=True))
        )

    def _merge_short(self, pieces: pa.Array) -> pa.ListArray:
        """Run vectorized BPE, merging each piece's lowest-rank pair (leftmost on ties) per round."""
        data, offsets = flatten_bytes(pieces)
        ids = self._byte_ids[data]
        lengths = np.diff(offsets)
        unfinished = np.arange(len(pieces))
        # Rank of the token formed by merging each token with the next one.
        merge_ranks = self._pair_ranks(ids, np.roll(ids, -1))
        merge_ranks[offsets[1:] - 1] = _NO_TOKEN
        finished = [unfinished[:0]]
        results = [pa.array([], pa.list_(pa.int32()))]
        while len(unfinished):
            bounds = lengths_to_offsets(lengths)
            best_merges = np.minimum.reduceat(
                merge_ranks << 32 | np.arange(len(ids)), bounds[:-1]
            )
            can_merge = best_merges >> 32 != _NO_TOKEN
            keep_mask = np.repeat(can_merge, lengths)
            finished.append(unfinished[~can_merge])
            results.append(
                to_list_array(ids[~keep_mask].astype(np.int32), lengths[~can_merge])
            )

            pos = best_merges[can_merge] & 0xFFFFFFFF
            ids[pos], merge_ranks[pos], keep_mask[pos + 1] = (
                merge_ranks[pos],
                _NO_TOKEN,
                False,
            )
            left = pos[pos > bounds[:-1][can_merge]]
            right = pos[pos + 2 < bounds[1:][can_merge]]
            merge_ranks[left - 1] = self._pair_ranks(ids[left - 1], ids[left])
            merge_ranks[right] = self._pair_ranks(ids[right], ids[right + 2])
            ids = ids[keep_mask]
            merge_ranks = merge_ranks[keep_mask]
            lengths = lengths[can_merge] - 1
            unfinished = unfinished[can_merge]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(finished)))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = np.full(len(left), _NO_TOKEN)
        found, pair_indices = find_sorted(self._pairs, left << 32 | right)
        ranks[found] = self._merged[pair_indices]
        return ranks

    def _merge_long(self, piece: bytes) -> list[int]:
        """Merge one piece using a heap of candidate pairs, so even huge pieces take O(n log n)."""
        end_by_start = {start: start + 1 for start in range(len(piece))}
        start_by_end = {end: start for start, end in end_by_start.items()}
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int | None, end: int | None) -> None:
            if start is not None and end is not None and piece[start:end] in self.ranks:
                heapq.heappush(heap, (self.ranks[piece[start:end]], start, end))

        for start in range(len(piece) - 1):
            push_candidate(start, start + 2)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = end_by_start.get(start)
            if end_by_start.get(middle) == end:
                del end_by_start[middle], start_by_end[middle]
                end_by_start[start], start_by_end[end] = end, start
                push_candidate(start_by_end.get(start), end)
                push_candidate(start, end_by_start.get(end))
        return [self.ranks[piece[start:end]] for start, end in end_by_start.items()]


class _Encoder:
    """Per-task encoder that caches token ids by piece and resets the cache when it grows too large.

    A piece that is already a token is never merged, so the cache is seeded with the vocabulary.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.splitter = Pretokenizer()
        n_tokens = len(vocabulary.tokens)
        self.pieces = vocabulary.tokens
        self.piece_ids = to_list_array(
            np.arange(n_tokens, dtype=np.int32), np.ones(n_tokens, int)
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = flatten_bytes(texts)
        pieces = unflatten_bytes(
            data, self.splitter.piece_offsets(data, offsets)
        ).dictionary_encode()
        ids = self._ids_of(pieces.dictionary).take(pieces.indices).flatten().to_numpy()

        starts = lengths_to_offsets(self.vocabulary.lengths[ids])
        counts = np.diff(np.searchsorted(starts, offsets))
        starts_in_text = (starts[:-1] - np.repeat(offsets[:-1], counts)).astype(
            np.int32
        )
        return make_struct_array(
            ids=to_list_array(ids, counts),
            offsets=to_list_array(starts_in_text, counts),
        )

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        tokens = self.vocabulary.tokens
        if self.pieces.nbytes > tokens.nbytes + _CACHE_BYTES:
            self.pieces, self.piece_ids = tokens, self.piece_ids[: len(tokens)]
        cache_indices = pc.index_in(pieces, self.pieces).fill_null(-1).to_numpy().copy()
        cache_misses = pieces.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.pieces) + np.arange(
            len(cache_misses)
        )
        self.pieces = pa.concat_arrays([self.pieces, cache_misses])
        self.piece_ids = pa.concat_arrays(
            [self.piece_ids, self.vocabulary.merge(cache_misses)]
        )
        return self.piece_ids.take(cache_indices)
