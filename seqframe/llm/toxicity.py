"""Toxicity classification with a classifier chain (Read et al., 2011) of sparse logistic models.

Each category's model takes its selected text features and the predicted probabilities of the
preceding categories. It is trained on out-of-fold probabilities, with both feature selection and
fitting done on the other folds, so its weights reflect how reliable they are on unseen text.
A feature is a lowercased word or a byte prefix of it, which matches inflections of the same stem.
Features are binary, so two insults contribute as much in a long text as in a short one.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
    xxhash64,
)

from seqframe.llm.frames import sample_labelled_documents, scratch_tables
from seqframe.llm.logistic import SparseRows, fit_logistic, sigmoid
from seqframe.llm.texts import (
    Words,
    find_sorted,
    leading_bytes,
    apply_text_kernel,
    make_struct_array,
    splitmix64,
)
from seqframe.operators.arrow import to_list_array

_STEM_BYTES = range(4, 9)
_IN_WORD = np.array(
    [chr(byte) not in string.whitespace + "\"'(),.:;?" for byte in range(256)]
)
# Only about one feature in 100,000 reaches this G statistic by chance.
_MIN_EVIDENCE = 18.0
_SIEVE_SIZE = 1 << 18


class _BinaryClassifier(NamedTuple):
    """A logistic model. Weight order: features (`cues`), preceding probabilities, intercept."""

    cues: np.ndarray
    weights: np.ndarray

    def predict(
        self, feature_matrix: SparseRows, previous_probs: np.ndarray
    ) -> np.ndarray:
        return sigmoid(
            feature_matrix.select_columns(self.cues)
            .with_dense(previous_probs)
            .dot(self.weights)
        )


class ClassifierChain(NamedTuple):
    """One classifier per category. `features` holds the sorted hashes of all selected features."""

    categories: tuple[str, ...]
    features: np.ndarray
    links: list[_BinaryClassifier]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each full text and add `probabilities`, a struct with one field per category.

        Null and empty texts are scored as having no features. Rows are scored independently, so
        duplicates are preserved, as are all columns except an existing `probabilities` column.
        """

        def predict(texts: pa.Array) -> pa.StructArray:
            feature_matrix = _build_feature_matrix(texts, self.features)
            probs = np.empty((len(texts), 0))
            for classifier in self.links:
                probs = np.column_stack(
                    [probs, classifier.predict(feature_matrix, probs)]
                )
            return make_struct_array(**dict(zip(self.categories, probs.T.copy())))

        schema = ", ".join(f"`{category}` double" for category in self.categories)
        return docs.withColumn(
            "probabilities", apply_text_kernel(predict, schema, "text")
        )


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_rows: int = 30_000,
    n_folds: int = 3,
) -> ClassifierChain:
    """Train a classifier chain on the 0/1 columns `categories` of `labels`, in that order.

    Training uses the full text of at most `max_rows` labelled documents. Each category selects all
    features that meet the G statistic threshold, and the L1 penalty determines which get a nonzero
    weight. Only the documents' feature matches are collected to the driver, not their text.

    A null label excludes the document from that category only. Labels without a document and rows
    with a null id are ignored, and rows are deduplicated by id. A category without positive
    examples gets a low probability for every text.
    """
    if not categories or n_folds < 2:
        raise ValueError("a chain needs a category and at least two folds")
    targets = array(
        *(coalesce(labels[name].cast("int"), lit(-1)) for name in categories)
    )
    labelled = labels.select("doc_id", targets.alias("targets")).filter(
        array_max("targets") >= 0
    )
    fold = pmod(xxhash64("doc_id"), n_folds).alias("fold")
    with scratch_tables(docs.sparkSession, "toxicity") as save:
        sample = save(
            sample_labelled_documents(docs, labelled, max_rows).select("*", fold),
            heavy=True,
        )
        selected = _select_features(sample, len(categories), n_folds).toArrow()
        features, feature_indices = np.unique(
            selected["feature"].to_numpy(), return_inverse=True
        )

        def match_features(texts: pa.Array) -> pa.ListArray:
            matches = _build_feature_matrix(texts, features)
            return to_list_array(
                matches.columns.astype(np.int32),
                np.bincount(matches.rows, None, len(texts)),
            )

        matches = apply_text_kernel(match_features, "array<int>", "text").alias("found")
        train_data = (
            sample.select("doc_id", "fold", "targets", matches)
            .toArrow()
            .sort_by("doc_id")
        )

    def get_feature_indices(category: int, held_out: int) -> np.ndarray:
        mask = (selected["category"].to_numpy() == category) & (
            selected["fold"].to_numpy() == held_out
        )
        return np.sort(feature_indices[mask])

    matches = SparseRows.of_lists(train_data["found"].combine_chunks(), len(features))
    targets = (
        pc.list_flatten(train_data["targets"]).to_numpy().reshape(-1, len(categories))
    )
    folds = train_data["fold"].to_numpy()
    oof_probs = np.zeros(targets.shape)
    classifiers = []
    for category, target in enumerate(targets.T):
        previous_probs = oof_probs[:, :category]
        # Fold `n_folds` is empty, so the last iteration fits the final model on all rows.
        for held_out in range(n_folds + 1):
            indices = get_feature_indices(category, held_out)
            inputs = matches.select_columns(indices).with_dense(previous_probs)
            classifier = _BinaryClassifier(
                indices,
                fit_logistic(inputs, target > 0, (target >= 0) & (folds != held_out)),
            )
            is_held_out = folds == held_out
            oof_probs[is_held_out, category] = classifier.predict(
                matches, previous_probs
            )[is_held_out]
        classifiers.append(classifier)
    return ClassifierChain(tuple(categories), features, classifiers)


def _select_features(sample: DataFrame, n_categories: int, n_folds: int) -> DataFrame:
    """Select significant, positively associated features per `category` and held-out `fold`."""
    cells = [
        (c, f, label)
        for c in range(n_categories)
        for f in range(n_folds)
        for label in (0, 1)
    ]
    count_exprs = [
        expr(f"count_if(targets[{c}] = {label} AND fold = {f}) AS n_{c}_{f}_{label}")
        for c, f, label in cells
    ]
    totals = sample.agg(*count_exprs).first()

    def build_g_test(category: int, held_out: int) -> Column:
        count_columns = [
            [f"n_{category}_{f}_{y}" for f in range(n_folds) if f != held_out]
            for y in (0, 1)
        ]
        feature_counts = [expr(" + ".join(group)) for group in count_columns]
        g_stat = _g_statistic(
            *feature_counts, *(sum(totals[n] for n in group) for group in count_columns)
        )
        fields = {"category": lit(category), "fold": lit(held_out), "evidence": g_stat}
        return struct(*(value.alias(name) for name, value in fields.items()))

    g_tests = array(
        *(build_g_test(c, f) for c in range(n_categories) for f in range(n_folds + 1))
    )
    features = explode(
        apply_text_kernel(_distinct_features, "array<long>", "text")
    ).alias("feature")
    return (
        sample.select("targets", "fold", features)
        .groupBy("feature")
        .agg(*count_exprs)
        .filter(" + ".join(f"n_{c}_{f}_1" for c, f, label in cells if label) + " > 1")
        .select("feature", inline(g_tests))
        .filter(col("evidence") >= _MIN_EVIDENCE)
    )


def _g_statistic(
    negative: Column, positive: Column, total_negative: int, total_positive: int
) -> Column:
    """Compute the G statistic of a feature's label counts; null unless positively associated."""

    def entropy(*counts: Column) -> Column:
        return sum(when(n > 0, n * log(sum(counts) / n)).otherwise(0.0) for n in counts)

    information_gain = (
        entropy(lit(total_negative), lit(total_positive))
        - entropy(negative, positive)
        - entropy(total_negative - negative, total_positive - positive)
    )
    return when(
        positive * total_negative > negative * total_positive, 2 * information_gain
    )


def _hash_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (hashes, text indices) for whole words, then for each prefix length."""
    words = Words.of(pc.utf8_lower(texts), _IN_WORD.take)
    text_indices = words.owners
    lengths = words.ends - words.starts
    yield words.hashes().view(np.int64), text_indices
    prefixes = leading_bytes(words.data, words.starts, lengths)
    for n_bytes in _STEM_BYTES:
        eligible = np.flatnonzero(lengths >= n_bytes)
        text_indices = text_indices[eligible]
        lengths = lengths[eligible]
        prefixes = prefixes[eligible]
        yield splitmix64(prefixes << np.uint64(64 - 8 * n_bytes)).view(
            np.int64
        ), text_indices


def _distinct_features(texts: pa.Array) -> pa.ListArray:
    hashes, text_indices = map(np.concatenate, zip(*_hash_features(texts)))
    _, unique_indices = np.unique(hashes + text_indices, return_index=True)
    unique_indices = unique_indices[np.argsort(text_indices[unique_indices])]
    return to_list_array(
        hashes[unique_indices],
        np.bincount(text_indices[unique_indices], minlength=len(texts)),
    )


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    """Build a sparse binary matrix marking which of the sorted `features` each text contains."""
    prefilter = np.zeros(_SIEVE_SIZE, bool)
    prefilter[features & (_SIEVE_SIZE - 1)] = True
    packed_coords = []
    for hashes, text_indices in _hash_features(texts):
        candidates = np.flatnonzero(prefilter[hashes & (_SIEVE_SIZE - 1)])
        matched, columns = find_sorted(features, hashes[candidates])
        packed_coords.append(text_indices[candidates[matched]] << 32 | columns)
    packed_coords = np.unique(np.concatenate(packed_coords))
    return SparseRows(
        *np.divmod(packed_coords, 1 << 32),
        np.ones(len(packed_coords)),
        len(texts),
        len(features),
    )
