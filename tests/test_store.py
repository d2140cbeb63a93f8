from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from afterward import runtime
from afterward.operators.joins import KeySet
from afterward.runtime import create_local_df
from afterward.sources.store import Store


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "id bigint, value string")


def read_stored_rows(store, table_name="items"):
    return sorted(Store(store.spark, store.root).read(table_name).collect())


def test_replace_preserves_existing_readers_and_unmanaged_files(store, pairs):
    original_df = store.replace("items", pairs((1, "a")))
    (original_folder,) = store.folders("items")
    unmanaged_file = Path(store.root, "items", "notes.txt")
    unmanaged_file.write_text("not ours")
    store.replace("items", pairs((2, "b")))
    assert (
        read_stored_rows(store),
        original_df.collect(),
        unmanaged_file.exists(),
    ) == ([(2, "b")], [(1, "a")], True)
    assert store.superseded_folders() == [original_folder]


@pytest.mark.parametrize("max_parts", [1, 2, 100])
def test_upserts_insert_replace_and_delete_by_key(spark, tmp_path, pairs, max_parts):
    store = Store(spark, str(tmp_path), max_parts)
    store.upsert("items", pairs((1, "a"), (1, "b"), (2, "c"), (3, "d")), ["id"])
    store.upsert(
        "items",
        pairs((1, "e"), (4, "f")),
        ["id"],
        touched=pairs((1, None), (2, None), (4, None)),
    )
    store.append("items", pairs((2, "g")))
    store.upsert("items", pairs((4, "h")), ["id"])
    expected = [(1, "e"), (2, "g"), (3, "d"), (4, "h")]
    assert read_stored_rows(store) == expected
    store.compact("items")
    assert sorted(spark.read.parquet(*store.folders("items")).collect()) == expected


def test_compaction_merges_recent_appends_without_rewriting_older_data(
    spark, tmp_path, pairs
):
    store = Store(spark, str(tmp_path), max_parts=3)
    folder_history = []
    for key in range(8):
        store.append("items", pairs((key, "a")))
        folder_history.append(store.folders("items"))
    assert [len(folders) for folders in folder_history] == [1, 2, 3, 4, 3, 4, 5, 4]
    assert folder_history[-1][:2] == [folder_history[0][0], folder_history[4][1]]
    store.delete("items", pairs((0, None), (5, None)).select("id"))
    assert read_stored_rows(store) == [(key, "a") for key in (1, 2, 3, 4, 6, 7)]


def test_failed_transaction_is_rolled_back(store, pairs):
    store.replace("items", pairs((1, "a")))
    with pytest.raises(KeyboardInterrupt), store.transaction():
        store.append("items", pairs((2, "b")))
        store.set_note("done", True)
        raise KeyboardInterrupt
    assert (
        read_stored_rows(store),
        store.read("items").count(),
        store.note("done"),
    ) == ([(1, "a")], 1, None)


def test_stale_writer_cannot_overwrite_newer_commits(store):
    stale_store = Store(store.spark, store.root)
    for count in range(11):
        store.set_note("count", count)
    with pytest.raises(FileExistsError):
        stale_store.set_note("count", -1)
    assert Store(store.spark, store.root).note("count") == 10


def test_missing_table_and_schema_mismatch_raise_clear_errors(store, pairs):
    with pytest.raises(LookupError, match="no table 'items'"):
        store.read("items")
    assert store.replace("items", pairs()).count() == 0
    with pytest.raises(ValueError, match="holds struct<id:bigint,value:string>"):
        store.append("items", pairs((1, "a")).drop("value"))


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(runtime.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 2 rows"):
        runtime.collect_at_most(spark.range(3), 2, "rows")


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_checkpoint_dir(cluster_session)


def test_large_upsert_and_delete_key_sets_are_not_broadcast(
    store, pairs, monkeypatch, capsys
):
    monkeypatch.setattr("afterward.operators.joins.MAX_BROADCAST_ROWS", 10)
    store.replace(
        "items", pairs((None, "old"), *((key, "old") for key in range(5_000)))
    )
    store.upsert("items", pairs(*((key, "new") for key in range(900))), ["id"])
    store.delete("items", store.spark.range(800, 1_000))
    df = store.read("items")
    df.explain()
    exact_joins = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Join" in line and "_write" in line
    ]
    assert exact_joins and all("SortMergeJoin" in line for line in exact_joins)
    expected = [
        (key, "new" if key < 800 else "old")
        for key in (*range(800), *range(1_000, 5_000))
    ]
    assert df.orderBy("id").collect() == [(None, "old"), *expected]
