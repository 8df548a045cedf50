"""Word-based language identification with character n-gram backoff.

This follows Jauhiainen et al. (2016). A word is a lowercased run of letters. A word seen in any
training language is scored by its log frequency in each language. An out-of-vocabulary (OOV) word
gets the mean score of its longest known character n-grams, backing off as far as unigrams.

All word and n-gram features are stored in a table. Tasks hold a bounded cache of the frequent
features and look up the rest with joins, so the cache size does not affect the results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    count,
    desc,
    element_at,
    exp,
    inline,
    least,
    lit,
    log,
    make_valid_utf8,
    max_by,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from seqframe.llm.frames import SaveFn, salted_join, save_result, scratch_tables
from seqframe.llm.texts import (
    LETTER,
    Words,
    character_classes,
    decode_code_points,
    unflatten_bytes,
    enumerate_runs,
    find_sorted,
    flatten_bytes,
    hash_slices,
    hash_windows,
    limit_arrow_batches,
    lengths_to_offsets,
    apply_text_kernel,
    make_struct_array,
    splitmix64,
    get_batch_slices,
    enumerate_windows,
)
from seqframe.operators.arrow import to_list_array

UNDETERMINED = "und"

_MAX_LANGUAGES = 2000
_WHOLE_WORD = 0
_ROWS_BEFORE_MERGING = 1 << 20
_UNSEEN_SHARE = 1e-7
_ROW_KEY = ["hash", "second_hash"]


class LanguageModel(NamedTuple):
    """A trained language identification model.

    `table` has one row per word or n-gram `feature`, with `gains` in the order of `languages`,
    which is sorted by descending training word count. A gain is the feature's log frequency in a
    language minus the log frequency assumed for unseen features. `features` caches the sorted
    frequent features, and the `gains` field holds their gains, flattened in row-major order.
    """

    languages: list[str]
    max_order: int
    table: DataFrame
    features: np.ndarray
    gains: np.ndarray

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add a `language` struct with each full text's most likely `code` and a `score` in [0, 1].

        Null texts and texts without letters get "und" with score 0, as do all texts if the model
        is empty. Ties go to the language with the most training words. Rows are classified
        independently, so duplicates are preserved. Other columns pass through; an existing
        `language` column is replaced. `docs` is scanned twice.
        """
        if not self.languages:
            return docs.withColumn(
                "language", _prediction_struct(lit(UNDETERMINED), lit(0.0))
            )
        # Include the id in the join key, if present, so duplicate texts do not cause skew.
        key_cols = [name for name in docs.columns if name.lower() in ("doc_id", "text")]
        row_key = [
            xxhash64(lit(seed), *key_cols).alias(name)
            for seed, name in enumerate(_ROW_KEY)
        ]
        with scratch_tables(docs.sparkSession, "language-scores") as save:
            gain_sums = self._text_sums(docs.select(*row_key, "text"), save)
            predictions = gain_sums.select(
                *_ROW_KEY, self._likeliest().alias("language")
            )
            predictions = save_result(predictions, "languages", heavy=True)

        alias_to_name = {f"column_{i}": name for i, name in enumerate(docs.columns)}
        keyed_docs = docs.select("*", *row_key).toDF(*alias_to_name, *_ROW_KEY)
        output_names = {
            "language" if name.lower() == "language" else alias: name
            for alias, name in alias_to_name.items()
        }
        output_names["language"] = "language"
        joined = keyed_docs.join(predictions.hint("shuffle_hash"), _ROW_KEY, "left")
        return joined.select(*output_names).toDF(*output_names.values())

    def _text_sums(self, texts: DataFrame, save: SaveFn) -> DataFrame:
        """Compute `n_words` and the per-language `sums` of word gains for each row key."""
        n_languages = len(self.languages)
        gains = self.gains.reshape(-1, n_languages)
        score_words = partial(
            _score_frequent_words,
            features=self.features,
            gains=gains,
            classes=character_classes(),
        )
        schema = (
            "n_words long, gains array<double>, rare array<struct<word string, n long>>"
        )
        partial_scores = save(
            texts.select(
                *_ROW_KEY, apply_text_kernel(score_words, schema, "text").alias("part")
            )
            .dropDuplicates(_ROW_KEY)
            .select(*_ROW_KEY, "part.*"),
            heavy=True,
        )
        rare_counts = partial_scores.select(*_ROW_KEY, inline("rare"))
        words = rare_counts.groupBy("word").agg(count("*").alias("n_rows"))
        words = save(
            words.withColumn("feature", apply_text_kernel(_hash_words, "long", "word")),
            heavy=True,
        )
        # Materialize the gains to free their shuffle files before the larger join writes its own.
        word_gains = save(self._word_gains(words, save), heavy=True)
        rare_gains = salted_join(
            rare_counts, word_gains, ["word"], _ROW_KEY, counts=words
        )
        gain_sums = array(
            *(F.sum(col("n") * col("gains")[i]) for i in range(n_languages))
        )
        return (
            partial_scores.select(*_ROW_KEY, "n_words", "gains", lit(1).alias("n"))
            .unionByName(rare_gains.drop("word"), allowMissingColumns=True)
            .groupBy(*_ROW_KEY)
            .agg(F.max("n_words").alias("n_words"), gain_sums.alias("sums"))
        )

    def _word_gains(self, words: DataFrame, save: SaveFn) -> DataFrame:
        """Look up the `gains` of each `word`, backing off to its longest known n-grams if OOV."""
        feature_gains = self.table.select("feature", col("gains").cast("array<double>"))
        extract_ngrams = partial(
            _fallback_ngrams, features=self.features, max_order=self.max_order
        )
        ngram_array = apply_text_kernel(
            extract_ngrams, "array<struct<order long, feature long>>", "word"
        )
        oov_words = words.join(feature_gains, "feature", "left_anti")
        ngrams = save(oov_words.select("word", inline(ngram_array)), heavy=True)
        counts = ngrams.groupBy("feature").agg(count("*").alias("n_rows"))
        mean_gains = array(*(avg(col("gains")[i]) for i in range(len(self.languages))))
        backoff_gains = (
            salted_join(ngrams, feature_gains, ["feature"], ["word"], counts=counts)
            .groupBy("word", "order")
            .agg(mean_gains.alias("gains"))
            .groupBy("word")
            .agg(max_by("gains", "order").alias("gains"))
        )
        return (
            words.join(feature_gains, "feature")
            .select("word", "gains")
            .unionByName(backoff_gains)
        )

    def _likeliest(self) -> Column:
        gain_sums = col("sums")
        n_words = col("n_words")
        max_sum = array_max(gain_sums)
        code = element_at(
            lit(self.languages), array_position(gain_sums, max_sum).cast("int")
        )
        # Words are far from independent, so use sqrt(n_words) as the softmax temperature.
        normalizer = aggregate(
            gain_sums, lit(0.0), lambda acc, x: acc + exp((x - max_sum) / sqrt(n_words))
        )
        undetermined = _prediction_struct(lit(UNDETERMINED), lit(0.0))
        return when(n_words > 0, _prediction_struct(code, 1 / normalizer)).otherwise(
            undetermined
        )


def train_language_model(
    docs: DataFrame,
    max_order: int = 5,
    min_share: float = 1e-6,
    max_entries: int = 4_000_000,
) -> LanguageModel:
    """Train a model by counting words and n-grams of up to `max_order` characters per `lang`.

    No features are pruned. Tasks cache those whose relative frequency is at least `min_share`
    among features of the same order in any language. That threshold is doubled until the cache
    holds at most `max_entries` gains. Both settings only affect how much is looked up with joins.

    Rows with a null `lang` or no letters are skipped. Duplicate rows are counted each time, and
    other columns are ignored.
    """
    limit_arrow_batches(docs.sparkSession)
    labelled = docs.select("lang", make_valid_utf8("text").alias("text")).dropna()
    with scratch_tables(docs.sparkSession, "languages") as save:
        count_words = partial(_count_words, classes=character_classes())
        word_counts = save(
            labelled.mapInArrow(count_words, "lang string, word string, n long")
            .groupBy("lang", "word")
            .agg(F.sum("n").alias("n")),
            heavy=True,
        )
        count_features = partial(_count_features, max_order=max_order)
        feature_counts = save(
            word_counts.mapInArrow(
                count_features, "lang string, order long, feature long, n long"
            )
            .groupBy("lang", "order", "feature")
            .agg(F.sum("n").alias("n")),
            heavy=True,
        )
        totals = save(
            feature_counts.groupBy("lang", "order").agg(F.sum("n").alias("total"))
        )
        ranked_languages = totals.filter(col("order") == _WHOLE_WORD).orderBy(
            desc("total"), "lang"
        )
        languages = [row.lang for row in ranked_languages.take(_MAX_LANGUAGES + 1)]
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(
                f"lang has over {_MAX_LANGUAGES} values; is it a language column?"
            )

        # A feature seen once must score higher than an unseen one, regardless of corpus size.
        max_totals = totals.groupBy("order").agg(F.max("total").alias("largest"))
        unseen_freq = least(lit(_UNSEEN_SHARE), 0.1 / col("largest"))
        relative_freq = col("n") / col("total")
        counts_with_totals = feature_counts.join(
            broadcast(totals.join(max_totals, "order")), ["lang", "order"]
        )
        language_gains = (
            F.max(when(col("lang") == lang, log(relative_freq / unseen_freq)))
            for lang in languages
        )
        gains = array(*map(zeroifnull, language_gains)).cast("array<float>")
        table = counts_with_totals.groupBy("feature").agg(
            F.max(relative_freq).alias("share"), gains.alias("gains")
        )
        table = save_result(table, "language-model", heavy=True)

    while (frequent_features := table.filter(col("share") >= min_share)).count() * len(
        languages
    ) > max_entries:
        min_share = 2 * min_share or _UNSEEN_SHARE
    cache = frequent_features.select("feature", "gains").toArrow().sort_by("feature")
    features = cache["feature"].to_numpy()
    gains = pc.list_flatten(cache["gains"]).to_numpy()
    return LanguageModel(languages, max_order, table, features, gains)


def _prediction_struct(code: Column, score: Column) -> Column:
    return struct(code.alias("code"), score.alias("score"))


def _score_frequent_words(
    texts: pa.Array, features: np.ndarray, gains: np.ndarray, classes: np.ndarray
) -> pa.StructArray:
    """Return each text's `n_words`, summed `gains` of cached words and `rare` (uncached) counts."""
    words, text_indices = _words(texts, classes)
    cached_ids, feature_indices = find_sorted(
        features, _hash_features(words.dictionary, _WHOLE_WORD)[0]
    )
    scores = np.zeros((len(words.dictionary), gains.shape[1]))
    is_rare = np.ones(len(scores), bool)
    word_ids = words.indices.to_numpy()
    scores[cached_ids], is_rare[cached_ids] = gains[feature_indices], False
    gain_sums = np.column_stack(
        [np.bincount(text_indices, s[word_ids], len(texts)) for s in scores.T]
    )
    packed_keys, counts = np.unique(
        (text_indices.astype(np.int64) << 32 | word_ids)[is_rare[word_ids]],
        return_counts=True,
    )
    rare_text_indices, rare_ids = np.divmod(packed_keys, 1 << 32)
    rare_counts = make_struct_array(word=words.dictionary.take(rare_ids), n=counts)
    return make_struct_array(
        n_words=np.bincount(text_indices, minlength=len(texts)),
        gains=to_list_array(
            gain_sums.ravel().astype(float), np.full(len(texts), gains.shape[1])
        ),
        rare=to_list_array(
            rare_counts, np.bincount(rare_text_indices, minlength=len(texts))
        ),
    )


def _hash_words(words: pa.Array) -> pa.Array:
    return pa.array(_hash_features(words, _WHOLE_WORD)[0])


def _fallback_ngrams(
    words: pa.Array, features: np.ndarray, max_order: int
) -> pa.ListArray:
    """Return each word's n-grams, backing off to the first order with a match in `features`."""
    chunks = [np.empty((3, 0), np.int64)]
    unmatched = np.arange(len(words))
    for order in range(max_order, 0, -1):
        hashes, word_indices = _hash_features(words.take(unmatched), order)
        chunks.append(
            np.stack([unmatched[word_indices], np.full(len(hashes), order), hashes])
        )
        unmatched = np.delete(unmatched, word_indices[find_sorted(features, hashes)[0]])
    word_indices, orders, hashes = np.hstack(chunks)
    ngrams = make_struct_array(order=orders, feature=hashes).take(
        np.argsort(word_indices, kind="stable")
    )
    return to_list_array(ngrams, np.bincount(word_indices, minlength=len(words)))


def _words(
    texts: pa.Array, classes: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize `texts` into lowercased runs of letters; return the words and their text indices."""

    def is_letter(data: np.ndarray) -> np.ndarray:
        letter_mask = (data | 32) - np.uint8(ord("a")) < 26
        non_ascii_indices = np.flatnonzero(data >= 128)
        code_points, offsets = decode_code_points(data[non_ascii_indices])
        letter_mask[non_ascii_indices] = np.repeat(
            classes[code_points] == LETTER, np.diff(offsets)
        )
        return letter_mask

    words = Words.of(texts, is_letter)
    boundaries = np.append(np.column_stack([words.starts, words.ends]), len(words.data))
    encoded = (
        unflatten_bytes(words.data, boundaries)
        .take(np.arange(0, len(boundaries) - 1, 2))
        .dictionary_encode()
    )
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    return pa.DictionaryArray.from_arrays(encoded.indices, lowercased), words.owners


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word or n-gram hashes and the word index of each. Spaces mark word boundaries."""
    if order == _WHOLE_WORD:
        data, offsets = flatten_bytes(words)
        return hash_slices(data, offsets[:-1], offsets[1:]).view(np.int64), np.arange(
            len(words)
        )
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise("", words, "", " " * (order > 1))
    )
    code_points, code_point_offsets = decode_code_points(data)
    word_indices, _, window_starts = enumerate_windows(
        np.diff(np.searchsorted(code_point_offsets, offsets)), order
    )
    return (
        hash_windows(splitmix64(code_points.astype(np.uint64)), order)[
            window_starts
        ].view(np.int64),
        word_indices,
    )


def _count_words(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for lang, batch in _group_by_language(batches, "text"):
            words = _words(batch["text"], classes)[0]
            counts = np.bincount(
                words.indices.to_numpy(), minlength=len(words.dictionary)
            )
            yield pa.table(
                {
                    "lang": pa.repeat(lang, len(counts)),
                    "word": words.dictionary,
                    "n": counts,
                }
            )

    return _sum_counts(iter_partial_counts())


def _count_features(
    batches: Iterator[pa.RecordBatch], max_order: int
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.Table]:
        for lang, batch in _group_by_language(batches, "word"):
            for order in range(max_order + 1):
                hashes, word_indices = _hash_features(batch["word"], order)
                group_cols = {
                    "lang": pa.repeat(lang, len(hashes)),
                    "order": np.full(len(hashes), order),
                }
                yield pa.table(
                    {
                        **group_cols,
                        "feature": hashes,
                        "n": batch["n"].take(word_indices),
                    }
                )

    return _sum_counts(iter_partial_counts())


def _group_by_language(
    batches: Iterator[pa.RecordBatch], text: str
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            yield from (
                (lang, lang_batch[row_slice])
                for row_slice in get_batch_slices(lang_batch[text])
            )


def _sum_counts(tables: Iterator[pa.Table]) -> Iterator[pa.RecordBatch]:
    """Yield partial sums of `n` grouped by the other columns, using a bounded row buffer."""

    def merge_counts(chunks: list[pa.Table]) -> list[pa.RecordBatch]:
        *group_cols, _ = column_names = chunks[0].column_names
        sums = (
            pa.concat_tables(chunks)
            .group_by(group_cols, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return (
            sums.select([*group_cols, "n_sum"])
            .rename_columns(column_names)
            .to_batches()
        )

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) >= _ROWS_BEFORE_MERGING:
            yield from merge_counts(buffer)
            buffer = []
    yield from merge_counts(buffer) if buffer else ()
