"""Tests for table storage, storage paths and the shared working directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shoplake.session import get_shared_folder, using_settings, new_work_folder
from shoplake.sources.outputs import write_csv_file
from shoplake.sources.storage import StoragePath
from shoplake.sources.store import BatchId, BatchTable, KeyedTable
from tests.helpers import assert_same_rows, frame

SCHEMA = "name string, amount bigint"


def summed(rows):
    return rows.groupBy("name").agg(F.sum("amount").alias("amount"))


def test_batches_are_merged_idempotently_and_compacted(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA, summed, max_parts=2)
    assert table.read().collect() == []
    for batch_number in (0, 1, 1, 2, 3, 0, 4, 5):
        table.add(
            frame(spark, SCHEMA, [("a", 1), (None, batch_number)]),
            BatchId("job", batch_number),
        )
    assert_same_rows(
        BatchTable(spark, str(tmp_path), SCHEMA, summed).read(), [("a", 6), (None, 15)]
    )
    # The last batch compacted the table into one part; the previous version's two parts are retained for its readers.
    assert len(json.loads((tmp_path / "_manifest.json").read_text())["parts"]) == 1
    assert len(list(tmp_path.glob("part-*"))) == 3


def test_compaction_skips_large_old_part_and_deletes_still_apply(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], max_parts=2)

    def upsert(name, *delete_keys):
        table.upsert(
            frame(spark, SCHEMA, [(name, 1)]),
            table.next_batch("job"),
            frame(spark, "name string", zip(delete_keys)),
        )
        return json.loads((tmp_path / "_manifest.json").read_text())["parts"]

    parts_by_version = [
        upsert("a"),
        upsert("b"),
        upsert("c"),
        upsert("d", "a"),
        upsert("e"),
    ]
    assert [list(sizes.values()) for sizes in parts_by_version] == [
        [1],
        [1, 1],
        [3],
        [3, 1],
        [3, 2],
    ]
    assert parts_by_version[2].keys() < parts_by_version[4].keys()
    assert_same_rows(table.read(), [(name, 1) for name in "bcde"])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    rows = frame(spark, SCHEMA, [("a", 1)])
    table.add(rows, BatchId("job", 0))
    with pytest.raises(Exception, match="no space"):
        table.replace(
            spark.range(1).selectExpr(
                "string(raise_error('no space')) name", "id amount"
            ),
            BatchId("job", 1),
        )
    assert table.read().collect() == [("a", 1)]
    table.add(rows, BatchId("job", 1))
    assert table.read().count() == 2


def test_parts_from_previous_runs_are_never_deleted(spark, tmp_path):
    rows = frame(spark, SCHEMA, [("a", 1)])
    BatchTable(spark, str(tmp_path), SCHEMA).add(rows, BatchId("job", 0))
    (previous_part,) = tmp_path.glob("part-*")
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    for batch_number in (1, 2, 3):
        table.replace(rows, BatchId("job", batch_number))
    assert previous_part.exists()


def test_upserts_replace_and_delete_by_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["name"], max_parts=2)
    steps = [
        ([("a", 1), ("b", 1), (None, 1)], ["z"], [("a", 1), ("b", 1), (None, 1)]),
        ([("a", 2), (None, 2)], ["a", "b"], [("a", 2), (None, 2)]),
        ([("c", 3)], ["a"], [("c", 3), (None, 2)]),
        ([("b", 4)], [], [("b", 4), ("c", 3), (None, 2)]),
    ]
    for rows, delete_keys, expected in steps:
        table.upsert(
            frame(spark, SCHEMA, rows),
            table.next_batch("job"),
            frame(spark, "name string", zip(delete_keys)),
        )
        assert_same_rows(table.read(), expected)


def test_only_new_paths_can_be_discarded(spark, tmp_path):
    root = StoragePath(spark, str(tmp_path))
    root.put_line("note", "first")
    root.put_line("note", "zweite Übung")
    for path in (root, root / "note", root.new_child("own") / ".."):
        with pytest.raises(PermissionError):
            path.discard()
    assert [file.name for file in tmp_path.iterdir()] == ["note"]
    assert (root / "note").first_line() == "zweite Übung"


@pytest.mark.parametrize(
    "storage, streamed_parts", [("mounted", 0), ("joining", 0), ("other", 10)]
)
def test_csv_merge_streams_parts_only_as_fallback(
    spark, tmp_path, monkeypatch, storage, streamed_parts
):
    streamed_paths = []
    put_bytes = StoragePath.put_bytes

    def put_bytes_spy(directory, name, content, then=()):
        streamed_paths.extend(then)
        put_bytes(directory, name, content, then)

    def fake_concat(target, parts):
        """Simulate a filesystem with native file concatenation."""
        Path(target.uri).write_bytes(
            b"".join(Path(file.uri).read_bytes() for file in (target, *parts))
        )

    monkeypatch.setattr(StoragePath, "put_bytes", put_bytes_spy)
    if storage != "mounted":
        monkeypatch.setattr(StoragePath, "mounted_path", lambda _: None)
        monkeypatch.setattr(StoragePath, "can_concat", lambda _: storage == "joining")
        monkeypatch.setattr(StoragePath, "concat", fake_concat)
    report = (
        spark.range(1200, numPartitions=12)
        .filter("id >= 200")
        .selectExpr("id", "repeat('ü', id % 7 + 1) AS text")
    )
    out_dir = tmp_path / "all reports"
    write_csv_file(report, str(out_dir), "report.csv")
    lines = [
        "id,text",
        *(f"{row_id},{'ü' * (row_id % 7 + 1)}" for row_id in range(200, 1200)),
        "",
    ]
    assert (out_dir / "report.csv").read_bytes() == "\n".join(lines).encode()
    assert [file.name for file in out_dir.iterdir()] == ["report.csv"]
    assert len(streamed_paths) == streamed_parts


def test_work_folders_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert new_work_folder(session, "job").startswith(f"{tmp_path}/job-")
    assert new_work_folder(session, "job") != new_work_folder(session, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)


def test_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    with pytest.raises(KeyError), using_settings(spark, settings):
        assert [spark.conf.get(key) for key in settings] == ["3", "5"]
        raise KeyError
    assert [spark.conf.get(key) for key in settings] == ["8", "0"]
