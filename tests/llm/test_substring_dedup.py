import random

import numpy as np
import pytest

from seqframe.llm import substring_dedup
from seqframe.llm.substring_dedup import remove_repeated_spans
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_conflicting_columns,
    generate_text,
    with_clashes,
    split_words,
)
from tests.samples import collect_rows


def deduplicate_by_brute_force(texts, window):
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in removed
        ]
        seen.update(ngrams)
    return deduplicated


def assert_matches_brute_force(spark, texts, window):
    expected = deduplicate_by_brute_force(texts, window)
    actual = collect_rows(remove_repeated_spans(documents(spark, texts), window))
    assert {doc_id: split_words(text) for doc_id, text, *_ in actual} == expected
    for doc_id, text, n_words, n_removed, spans in actual:
        words = split_words(texts[doc_id])
        assert (n_words, n_removed) == (len(words), len(words) - len(expected[doc_id]))
        assert n_removed or text == texts[doc_id]
        sources = {span["source_id"]: None for span in spans}
        sources = {source_id: split_words(texts[source_id]) for source_id in sources}
        for start, n, source_id, source_start in map(dict.values, spans):
            assert (
                source_id < doc_id
                and words[start : start + n]
                == sources[source_id][source_start : source_start + n]
            )
    return {row[0]: row for row in actual}


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(
    ("window", "alphabet"), [(2, "abcdefghijklmnopqrst"), (9, "ab")]
)
def test_matches_brute_force_on_highly_branching_graph(spark, window, alphabet):
    rng = random.Random(window)
    texts = {
        7 * n
        - 50: "".join(
            w + rng.choice([" ", "\n", " \t"]) for w in rng.choices(alphabet, k=n)
        )
        for n in range(45)
    }
    assert_matches_brute_force(spark, texts, window)


def test_handles_repeated_passages_duplicates_and_edge_case_texts(spark):
    rng = random.Random(1)
    passage = split_words(generate_text(rng, 300))
    min_length_passage = split_words(generate_text(rng, 50))
    texts = dict(enumerate([*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "b " + "a " * 70]))
    texts |= {100 + n: f"own{n} {' '.join(passage)} end{n}" for n in range(300)}
    texts |= {
        500: " ".join(min_length_passage * 2),
        501: " ".join(min_length_passage[:49]),
    }
    texts |= {2**40: "x\n" + "  ".join(min_length_passage) + " y"}
    rows_by_id = assert_matches_brute_force(spark, texts, 50)
    assert rows_by_id[399][4] == [
        {"start": 1, "n_words": 300, "source_id": 100, "source_start": 1}
    ]
    assert [rows_by_id[doc_id][3] for doc_id in (500, 501)] == [0, 0] and rows_by_id[
        2**40
    ][1] == "x\ny"


def test_hash_collisions_do_not_remove_words(spark, monkeypatch):
    hash_windows = substring_dedup.hash_windows
    monkeypatch.setattr(
        substring_dedup,
        "hash_windows",
        lambda *args: hash_windows(*args) & np.uint64(7),
    )
    texts = {n: " ".join(f"w{n}_{i}" for i in range(40)) for n in range(5)}
    assert {row[3] for row in assert_matches_brute_force(spark, texts, 4).values()} == {
        0
    }


def test_handles_duplicate_and_null_ids_and_conflicting_columns(spark):
    docs = documents(spark, [(1, "a b c"), (1, "a b c"), (None, "x y"), (2, "a b x y")])
    result = remove_repeated_spans(with_clashes(docs, "N_WORDS"), window=2)
    actual = collect_rows(result.select("doc_id", "text", "n_words"), "doc_id")
    assert actual == [(1, "a b c", 3), (2, "x y", 4)]
    assert preserves_conflicting_columns(result)


def test_repeated_passage_is_added_to_graph_once(spark, monkeypatch):
    repeated_edges = substring_dedup._repeated_edges
    row_counts = []

    def spy_repeated_edges(occurrences):
        row_counts.append(occurrences.count())
        return repeated_edges(occurrences)

    monkeypatch.setattr(substring_dedup, "_repeated_edges", spy_repeated_edges)
    passage = generate_text(random.Random(2), 1000)
    assert_matches_brute_force(
        spark, {n: f"own{n} {passage} end{n}" for n in range(40)}, 50
    )
    assert row_counts[0] < 40 * 1000 / 10
