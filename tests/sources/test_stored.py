import pytest

from tallygate import StorageError
from tallygate.sources.stored import (
    AppendTable,
    KeyedTable,
    get_latest_version_path,
    save_table,
)
from tests.support import assert_rows

SCHEMA = "key bigint, value string"
BATCHES = [
    {1: "a", 2: "b", None: "c"},
    {2: None, 3: "d"},
    {},
    {None: "e", 3: "f"},
    {1: "g"},
    {1: "h", 4: "i"},
]


def test_save_table_adds_version_without_modifying_older_ones(spark, tmp_path):
    with pytest.raises(StorageError):
        get_latest_version_path(spark, str(tmp_path))
    first_df = save_table(spark.range(1), str(tmp_path))
    save_table(spark.range(2), str(tmp_path))
    assert (
        first_df.count(),
        spark.read.parquet(get_latest_version_path(spark, str(tmp_path))).count(),
    ) == (1, 2)


def test_batch_write_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    for batch_id, value in ((0, "a"), (1, "b"), (1, "replayed")):
        stored_df = table.write(spark.createDataFrame([(1, value)], SCHEMA), batch_id)
    assert_rows(stored_df, [(1, "b")])
    assert_rows(table.read(), [(1, "a"), (1, "b")])
    assert_rows(table.read(before=1), [(1, "a")])
    assert table.next_batch() == 2


@pytest.mark.parametrize("snapshot_every", [3, 32])
def test_keyed_table_returns_latest_row_per_key_as_of_any_batch(
    any_route, tmp_path, snapshot_every
):
    table = KeyedTable(
        any_route, str(tmp_path), SCHEMA, ["key"], snapshot_every=snapshot_every
    )
    for batch_id, batch in enumerate(BATCHES):
        table.write(any_route.createDataFrame(list(batch.items()), SCHEMA), batch_id)

    keys_df = any_route.createDataFrame([(3,), (3,), (None,), (8,)], "key bigint")
    expected = {}
    for batch_id, batch in enumerate([*BATCHES, {}]):
        assert_rows(table.read(before=batch_id), expected.items())
        assert_rows(
            table.lookup(keys_df, before=batch_id),
            [row for row in expected.items() if row[0] in (3, None)],
        )
        expected |= batch
    assert any("/batch=0/" in path for path in table.read().inputFiles()) == (
        snapshot_every == 32
    )


def test_growing_table_is_compacted(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id bigint", snapshot_every=2)
    for batch_id in range(4):
        table.write(spark.range(batch_id), batch_id)
    assert_rows(table.read(), zip([0, 0, 1, 0, 1, 2]))
    assert all(
        "/snapshots/" in path or "/batch=3/" in path
        for path in table.read().inputFiles()
    )


def test_small_upsert_to_large_table_does_not_trigger_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"], snapshot_every=1)
    table.write(spark.range(100_000), 0)
    table.write(spark.range(3), 1)
    assert not (tmp_path / "snapshots").exists()
