from skerry.operators.lookup import Lookup
from skerry.sources.literal import literal_table
from skerry.streaming.tables import AppendTable, UpsertTable
from tests.support import assert_same_rows, physical_plan

SCHEMA = "key string, value int"


def test_read_skips_batch_without_success_marker(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().isEmpty()
    table.write(literal_table(spark, [("a", 1)], SCHEMA), 0)
    (tmp_path / "batch=1").mkdir()
    (tmp_path / "batch=1" / "part-0.parquet").write_bytes(b"half a file")
    assert_same_rows(table.read(), [("a", 1)])


def test_upserts_and_deletes_persist_across_snapshot(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    keys = ["a", None, "b", "c"]
    expected_states = [{}]
    for batch in range(10):
        upserted_key, deleted_key = keys[batch % 4], keys[(batch + 1) % 4]
        deletes = literal_table(spark, [(deleted_key,)], "key string")
        table.write(
            literal_table(spark, [(upserted_key, batch)], SCHEMA), batch, deletes
        )
        expected_states.append(
            {
                key: value
                for key, value in (expected_states[-1] | {upserted_key: batch}).items()
                if key != deleted_key
            }
        )

    assert_same_rows(table.read(), expected_states[-1].items())
    for batch in (0, 7, 8):
        assert_same_rows(table.read(before=batch), expected_states[batch].items())
    scanned_dirs = {
        "/".join(file.split("/")[-3:-1]) for file in table.read().inputFiles()
    }
    assert scanned_dirs == {"snapshots/batch=7", "changes/batch=8", "changes/batch=9"}


def test_key_lookup_prunes_buckets_without_listing_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(AppendTable, "batches")
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch in range(2):
        table.write(
            literal_table(spark, [(key, batch) for key in "abc"], SCHEMA), batch
        )
    matched = table.read(
        before=2, matching=Lookup(literal_table(spark, [("b",)], "key string"), ["key"])
    )
    assert_same_rows(matched, [("b", 1)])
    assert "EqualTo(bucket," in physical_plan(matched)
