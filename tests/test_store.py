"""Test that store commits are atomic and that cleanup deletes only data written by the current run."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from pacemark.operators.state import COMPACT_AFTER, KeyedTable
from pacemark.sources import store as stores
from pacemark.sources.files import (
    HadoopFolder,
    create_scratch_folder,
    get_shared_folder,
)
from pacemark.sources.store import Store, publish
from tests.support import collect_rows, collect_values


def test_failed_transaction_preserves_last_committed_version(spark, tmp_path):
    publish("numbers", spark.range(2), str(tmp_path))
    with pytest.raises(PySparkException, match="broken"), Store(
        spark, str(tmp_path)
    ).change() as txn:
        txn.marks["done"] = True
        txn.append("numbers", spark.range(2, 4))
        txn.replace(
            "others", spark.range(1).selectExpr("string(raise_error('broken')) AS text")
        )
    store = Store(spark, str(tmp_path))
    assert (store.names, store.marks, collect_values(store.read("numbers"), "id")) == (
        ["numbers"],
        {},
        [0, 1],
    )


def test_rejects_commit_from_stale_writer(spark, tmp_path):
    stale_store = Store(spark, str(tmp_path))
    publish("numbers", spark.range(1), str(tmp_path))
    with pytest.raises(FileExistsError), stale_store.change() as txn:
        txn.replace("numbers", spark.range(5))


def test_append_rejects_schema_mismatch(spark, tmp_path):
    publish("numbers", spark.range(1), str(tmp_path))
    with pytest.raises(ValueError, match="differ"), Store(
        spark, str(tmp_path)
    ).change() as txn:
        txn.append("numbers", spark.range(1).selectExpr("string(id) AS id"))


def test_direct_parquet_read_has_no_duplicates_after_rerun(spark, tmp_path):
    for size in (5, 2):
        publish("numbers", spark.range(size), str(tmp_path))
        with Store(spark, str(tmp_path)).change() as txn:
            txn.append("log", spark.range(size, size + 1))
    assert collect_values(spark.read.parquet(str(tmp_path / "numbers")), "id") == [0, 1]
    assert collect_rows(spark.read.parquet(str(tmp_path / "log")), "id", "batch") == [
        (2, 4),
        (5, 2),
    ]


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_commit_interrupted_between_renames_is_readable_and_recoverable(
    spark, tmp_path, monkeypatch, renames
):
    def commit_value(value):
        with Store(spark, str(tmp_path)).change() as txn:
            txn.replace("latest", spark.range(value, value + 1))
            txn.append("log", spark.range(value, value + 1))

    def move_or_fail(
        folder,
        name,
        target,
        allowed_moves=iter(range(1 + renames)),
        original_move=HadoopFolder.move,
    ):
        if next(allowed_moves, None) is None:
            raise OSError("power cut")
        original_move(folder, name, target)

    commit_value(1)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(HadoopFolder, "move", move_or_fail)
        commit_value(2)
    store = Store(spark, str(tmp_path))
    expected = {"latest": [2], "log": [1, 2]}
    assert {
        name: collect_values(store.read(name), "id") for name in expected
    } == expected
    store.settle()
    assert {
        name: collect_values(spark.read.parquet(str(tmp_path / name)), "id")
        for name in expected
    } == expected


def test_publish_does_not_overwrite_unmanaged_folder(spark, tmp_path):
    (tmp_path / "numbers").mkdir()
    with pytest.raises(FileExistsError, match="not a table of this store"):
        publish("numbers", spark.range(1), str(tmp_path))


def test_cleanup_deletes_only_superseded_folders_from_current_run(
    spark, tmp_path, monkeypatch
):
    def overwrite_tables(store, size):
        with store.change() as txn:
            txn.replace("plain", spark.range(size))
            txn.drop("listed", [None])
            txn.update("listed", spark.range(size))
        return store.parts("listed")[None][0]

    monkeypatch.setattr(stores, "KEPT_VERSIONS", 2)
    folders = [overwrite_tables(Store(spark, str(tmp_path)), 9)]
    store = Store(spark, str(tmp_path))
    folders += [overwrite_tables(store, size) for size in range(3)]
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]
    first_listed_path, first_plain_path, recent_path = store.unused()
    assert (
        first_listed_path,
        spark.read.parquet(first_plain_path).count(),
        recent_path,
    ) == (folders[0], 9, folders[2])


def test_upsert_keeps_latest_row_per_key_across_compactions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(COMPACT_AFTER, 2)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    table = KeyedTable("latest", ["key"])
    store = Store(session, str(tmp_path))
    expected = {}
    for value, key in enumerate(["a", None, "a", None, "b"]):
        with store.change() as txn:
            table.upsert(
                txn, session.sql("SELECT string(?) AS key, ? AS value", [key, value])
            )
        expected[key] = value
        assert dict(Store(spark, str(tmp_path)).read("latest").collect()) == expected
        assert len(store.parts("latest")[None]) <= 2
    assert collect_rows(
        table.read(store, session.sql("SELECT string(NULL) AS key"))
    ) == [(None, 3)]


def test_scratch_folder_is_created_under_shared_folder(spark):
    assert create_scratch_folder(spark).startswith(get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
