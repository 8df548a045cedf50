"""Supervised quality scoring with an additive model that uses only text statistics."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seqframe.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from seqframe.llm.frames import sample_labelled_documents
from seqframe.llm.texts import (
    Words,
    hash_windows,
    apply_text_kernel,
    splitmix64,
    enumerate_windows,
)
from seqframe.operators.arrow import from_matrix, to_matrix

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "symbols": "#$%&*+<=>@\\^_|~{}[]",
    "exclamations": "!?",
    "stops": ".,:;",
}
FEATURES = (
    "n_words",
    "word_length",
    "words_per_line",
    "short_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
    *_BYTE_CLASSES,
)
_PHRASE_WORDS = 4


class QualityModel(NamedTuple):
    """A quality classifier. The learned `tables.terms` refer to `FEATURES` by index."""

    tables: AdditiveModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the probability (0 to 1) that each full text is labelled good.

        Null texts are scored as empty strings. Rows are scored independently, so duplicates are
        kept. Other columns pass through, except that an existing `score` is overwritten.
        """

        def predict(texts: pa.Array) -> pa.Array:
            return pa.array(self.tables.predict(extract_text_features(texts)))

        return docs.withColumn("score", apply_text_kernel(predict, "double", "text"))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Train a model to predict the 0/1 column `label` from at most `max_rows` labelled documents.

    Null labels, labels with no matching document and rows with a null id are ignored, and one row
    is kept per id. If there are no labels, every text scores 0.5.
    """
    valid_labels = labels.select(
        "doc_id", labels[label].cast("int").alias("label")
    ).dropna()
    features = apply_text_kernel(
        lambda texts: from_matrix(extract_text_features(texts)), "array<double>", "text"
    )
    sample = (
        sample_labelled_documents(docs, valid_labels, max_rows)
        .select(
            "doc_id", (col("label") > 0).alias("is_good"), features.alias("features")
        )
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = to_matrix(sample["features"].combine_chunks(), len(FEATURES))
    return QualityModel(
        fit_additive_model(feature_matrix, sample["is_good"].to_numpy(), boosting)
    )


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All but the first three are proportions."""
    words = Words.of(texts)
    text_ids = words.owners
    hashes = words.hashes()
    lengths = words.ends - words.starts

    def sum_by_text(
        text_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def count_hashes(
        hashes: np.ndarray, text_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and occurrence count of each distinct (text, hash) pair."""
        keys, counts = np.unique(
            text_ids << 40 | (hashes >> 24).view(np.int64), return_counts=True
        )
        return keys >> 40, counts

    def duplicate_ratio(hashes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        return safe_divide(
            sum_by_text(text_ids) - sum_by_text(count_hashes(hashes, text_ids)[0]),
            sum_by_text(text_ids),
        )

    vocabulary_text_ids, frequencies = count_hashes(hashes, text_ids)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, vocabulary_text_ids, frequencies)
    repeats_previous = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    phrase_text_ids, _, phrase_starts = enumerate_windows(words.counts, _PHRASE_WORDS)

    line_breaks = np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    line_bounds = np.unique(np.append(0, line_breaks))
    line_starts = line_bounds[:-1]
    positions_in_line = np.arange(len(hashes)) - np.repeat(
        line_starts, np.diff(line_bounds)
    )
    line_hashes = np.add.reduceat(
        splitmix64(hashes + positions_in_line.astype(np.uint64)), line_starts
    )

    n_words = words.counts
    n_bytes = sum_by_text(text_ids, lengths)
    columns = [
        n_words,
        safe_divide(n_bytes, n_words),
        safe_divide(n_words, sum_by_text(text_ids[line_starts])),
        safe_divide(sum_by_text(text_ids[lengths <= 3]), n_words),
        safe_divide(sum_by_text(vocabulary_text_ids), n_words),
        safe_divide(max_frequencies, n_words),
        safe_divide(sum_by_text(text_ids[1:][repeats_previous]), n_words),
        duplicate_ratio(
            hash_windows(hashes, _PHRASE_WORDS)[phrase_starts], phrase_text_ids
        ),
        duplicate_ratio(line_hashes, text_ids[line_starts]),
    ]
    return np.column_stack(
        [*columns, safe_divide(_count_byte_classes(words), n_bytes[:, None])]
    )


def _count_byte_classes(words: Words) -> np.ndarray:
    byte_to_class = bytearray(256)
    for class_id, characters in enumerate(_BYTE_CLASSES.values(), 1):
        for byte in characters.encode():
            byte_to_class[byte] = class_id
    class_ids = np.frombuffer(words.data.tobytes().translate(byte_to_class), np.uint8)
    positions = np.flatnonzero(class_ids > 0)
    n_classes = len(_BYTE_CLASSES)
    flat_indices = (
        (np.searchsorted(words.offsets, positions, "right") - 1) * n_classes
        + class_ids[positions]
        - 1
    )
    return np.bincount(flat_indices, minlength=len(words.counts) * n_classes).reshape(
        -1, n_classes
    )
