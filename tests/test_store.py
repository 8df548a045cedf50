import pytest

from seqframe.sources.tables import create_small_dataframe
from tests.samples import collect_rows


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, value string")


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="'absent'"):
        store.read("absent")


def test_table_can_be_overwritten_by_query_that_reads_it(store, frame):
    store.replace("t", frame((1, "a")))
    before = store.read("t")
    store.replace("t", before.selectExpr("key + 1 AS key", "value"))
    assert (collect_rows(before), collect_rows(store.read("t"))) == (
        [(1, "a")],
        [(2, "a")],
    )


def test_upsert_replaces_all_rows_with_matching_keys(store, frame, any_budget):
    store.replace("t", frame((1, "a"), (1, "b"), (2, "c"), (3, "d")))
    duplicates = [(4, "g")] * 30
    for rows in ([(1, "e"), (2, "f"), (2, "ff"), *duplicates], [], [(2, "h")]):
        with store.commit() as commit:
            commit.upsert("t", frame(*rows), ["key"])
    assert collect_rows(store.read("t"), "key") == [
        (1, "e"),
        (2, "h"),
        (3, "d"),
        *duplicates,
    ]


def test_last_upsert_in_commit_wins(store, frame):
    with store.commit() as commit:
        for value in "abc":
            commit.upsert("t", frame((1, value)), ["key"])
    assert collect_rows(store.read("t")) == [(1, "c")]


def test_failed_commit_is_rolled_back(store, frame):
    store.replace("t", frame((1, "a")))
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.append("t", frame((2, "b")))
        commit.notes["seen"] = True
        assert commit.read("t").count() == 2
        raise InterruptedError
    assert (collect_rows(store.read("t")), store.notes()) == ([(1, "a")], {})
    assert len(store.unused_folders()) == 1


def test_compaction_preserves_rows_metadata_and_existing_files(store, frame, tmp_path):
    for i in range(3):
        with store.commit() as commit:
            commit.append("log", frame((i, "a")))
            commit.upsert("latest", frame((0, str(i))), ["key"])
            commit.notes["i"] = i
    files_before = set(tmp_path.rglob("*"))
    store.compact()
    assert collect_rows(store.read("log"), "key") == [(0, "a"), (1, "a"), (2, "a")]
    assert (collect_rows(store.read("latest")), store.notes()) == ([(0, "2")], {"i": 2})
    assert len(store.unused_folders()) == 6
    assert files_before <= set(tmp_path.rglob("*"))


def test_each_commit_starts_from_latest_version(store):
    for i in range(20):
        with store.commit() as commit:
            assert commit.notes.get("n", 0) == i
            commit.notes["n"] = i + 1


def test_concurrent_write_conflict_rejects_later_commit(store, frame):
    with pytest.raises(FileExistsError), store.commit() as stale_commit:
        stale_commit.replace("t", frame((1, "slow")))
        store.replace("t", frame((1, "fast")))
    assert collect_rows(store.read("t")) == [(1, "fast")]


def test_append_rejects_schema_mismatch(store, frame):
    store.replace("t", frame())
    with pytest.raises(ValueError, match="holds struct"), store.commit() as commit:
        commit.append("t", frame().drop("value"))


def test_unused_folders_include_failed_first_write_but_not_unmanaged_files(
    store, frame, tmp_path
):
    with pytest.raises(InterruptedError), store.commit() as commit:
        commit.replace("t", frame((1, "a")))
        raise InterruptedError
    (tmp_path / "store" / "t" / "notes.txt").write_text("")
    [unused_folder] = store.unused_folders()
    assert unused_folder.startswith(f"{store.path}/t/00000001-")


def test_tiered_compaction_limits_folder_count_and_preserves_rows(
    store, frame, monkeypatch
):
    monkeypatch.setattr("seqframe.sources.store._FOLDERS_PER_TIER", 3)
    folder_counts = []
    for i in range(14):
        with store.commit() as commit:
            commit.append("log", frame((i, "a")))
            commit.upsert("latest", frame((i % 6, str(i))), ["key"])
            commit.merge_tiers()
            folder_counts.append(
                max(len(table["folders"]) for table in commit.tables.values())
            )
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3, 4]
    assert collect_rows(store.read("log"), "key") == [(i, "a") for i in range(14)]
    assert collect_rows(store.read("latest"), "key") == sorted(
        (i % 6, str(i)) for i in range(8, 14)
    )
