import numpy as np
import pytest

from seqframe.llm import top_k
from seqframe.llm.top_k import top_k_join
from seqframe.sources.tables import create_small_dataframe
from tests.llm.samples import with_clashes
from tests.samples import collect_rows

SCHEMA = "id long, vector array<long>"


def run_top_k_join(spark, queries, candidates, k, **options):
    tables = (
        create_small_dataframe(spark, rows, SCHEMA) for rows in (queries, candidates)
    )
    return collect_rows(
        top_k_join(*map(with_clashes, tables), k, **options), "query_id", "rank"
    )


def top_k_by_brute_force(queries, candidates, k):
    def score(x, y):
        return max(-(2**63), min(sum(a * b for a, b in zip(x, y)), 2**63 - 1))

    return [
        (query_id, rank, candidate_id, -negated_score)
        for query_id, query in sorted(queries)
        for rank, (negated_score, candidate_id) in enumerate(
            sorted(
                (-score(query, vector), n) for n, vector in candidates if n != query_id
            )[:k],
            1,
        )
    ]


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize(("dims", "spread"), [(2, 3), (3, 1000), (32, 20)])
def test_matches_brute_force_with_ties_duplicates_and_unequal_norms(
    spark, dims, spread
):
    rng = np.random.default_rng(dims)
    vectors = rng.integers(-spread, spread + 1, (900, dims)) * rng.integers(
        0, 4, (900, 1)
    )
    vectors[::3] = vectors[1]
    rows = list(zip(rng.permutation(900).tolist(), vectors.tolist()))
    actual = run_top_k_join(spark, rows[:70], rows, 7, block_rows=8, slice_rows=200)
    assert actual == top_k_by_brute_force(rows[:70], rows, 7)


def test_clustered_candidates_are_pruned_per_query_block(spark, monkeypatch):
    solve = top_k._solve
    n_tile_rows = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        top_k, "_solve", lambda tile, k: n_tile_rows.add(len(tile)) or solve(tile, k)
    )
    vectors = np.repeat(1000 * np.eye(8, dtype=int), 250, axis=0)
    vectors += np.random.default_rng(0).integers(-9, 9, vectors.shape)
    rows = list(enumerate(vectors.tolist()))
    actual = run_top_k_join(spark, rows[::50], rows, 5, block_rows=1)
    assert actual == top_k_by_brute_force(rows[::50], rows, 5)
    assert 0 < n_tile_rows.value < 40 * len(rows) / 5


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    valid_rows = [(1, [1, 2]), (2, []), (3, [5]), (4, [0, 0, 9])]
    valid_rows += [(5, [2**30 + 1, 1]), (6, [-(2**62), 3])]
    rows = [*valid_rows, valid_rows[0], (7, None), (8, [1, None]), (None, [1, 1])]
    assert run_top_k_join(spark, rows, rows, 20) == top_k_by_brute_force(
        valid_rows, valid_rows, 20
    )
    no_overflow_rows = valid_rows[:5]
    assert run_top_k_join(
        spark, no_overflow_rows, no_overflow_rows, 1
    ) == top_k_by_brute_force(no_overflow_rows, no_overflow_rows, 1)
    assert (
        run_top_k_join(spark, rows, [], 3) == run_top_k_join(spark, [], rows, 3) == []
    )
