"""Tests for reading inputs and for table consistency across reruns and interrupted writes."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from stopwise.functions.times import epoch_minutes
from stopwise.incremental import keyed
from stopwise.incremental.keyed import KeyedTable
from stopwise.sources.literals import create_literal_df
from stopwise.sources.scratch import materialize, release_scratch, new_scratch_path
from stopwise.sources.tables import Table


def ids(df):
    return sorted(row.id for row in df.collect())


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3), "numbers")
    assert ids(materialized_df) == [0, 1, 2]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_release_scratch_preserves_unrelated_checkpoint_dir_contents(spark):
    other_app_dir = Path(spark.conf.get("spark.checkpoint.dir"), "another-application")
    other_app_dir.mkdir()
    scratch_dir = Path(new_scratch_path(spark, "anything")).parent
    assert scratch_dir.exists()
    release_scratch()
    assert other_app_dir.exists() and not scratch_dir.exists()


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock(**{"conf.get.return_value": None, "sparkContext.master": "yarn"})
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "anything")


def test_replace_supersedes_older_versions_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = Table(spark, str(tmp_path))
    table.append(spark.range(5))
    table.replace(spark.range(10, 12))
    table.append(spark.range(12, 13))
    assert ids(table.read()) == [10, 11, 12]
    assert [Path(path).name for path in table.obsolete_folders()] == ["000001-part"]
    assert len(list(tmp_path.iterdir())) == 4


def test_append_is_idempotent_per_label(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path)).append(spark.range(2), "monday")
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 1]


def test_uncommitted_write_is_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(2))
    (tmp_path / "000002-part-monday").mkdir()
    pq.write_table(
        pa.table({"id": [99]}), tmp_path / "000002-part-monday" / "half.parquet"
    )
    assert ids(table.read()) == [0, 1] and not table.has("monday")
    table.append(spark.range(2, 3), "monday")
    assert ids(table.read()) == [0, 1, 2]


def test_missing_table_reads_as_empty_only_with_declared_schema(spark, tmp_path):
    assert ids(Table(spark, str(tmp_path), "id int").read()) == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upserts_keep_latest_row_per_key_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PENDING_UPSERTS", 2)
    schema, expected = "id int, step int", {}
    table = KeyedTable(spark, str(tmp_path), ["id"], schema)
    for step in range(6):
        changes = {step: step, step // 2: step}
        table.upsert(create_literal_df(spark, schema, changes.items()), f"step-{step}")
        expected.update(changes)
        assert dict(table.read().collect()) == expected
    assert list(tmp_path.glob("*-full"))
    assert dict(
        table.lookup(create_literal_df(spark, "id int", zip([1, 1, 9]))).collect()
    ) == {1: 3}
    assert dict(table.upserted("step-2").collect()) == {1: 2, 2: 2}


def count_scanned_rows(df):
    """Execute the DataFrame and return the total number of rows output by its Parquet scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        node
        for node in map(leaves.apply, range(leaves.size()))
        if "parquet" in node.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def test_small_lookup_scan_size_does_not_grow_with_table(spark, tmp_path, set_options):
    set_options({"spark.sql.adaptive.enabled": "false"})

    def make_minutes_df(*bounds):
        time_expr = (
            "TIMESTAMP_NTZ '2026-03-01' + make_dt_interval(0, 0, int(id)) AS time"
        )
        return spark.range(*bounds, numPartitions=1).selectExpr(time_expr)

    clustering_col = epoch_minutes(col("time"))
    table = KeyedTable(
        spark, str(tmp_path), ["time"], "time timestamp_ntz", clustering_col
    )
    table.upsert(make_minutes_df(0, 5000))
    scanned_before = count_scanned_rows(table.lookup(make_minutes_df(4990, 5010)))
    for bounds in [(5000, 45_000), (45_000, 50_000)]:
        table.upsert(make_minutes_df(*bounds))
    assert (
        scanned_before
        == count_scanned_rows(table.lookup(make_minutes_df(49_990, 50_010)))
        == 5000
    )
    both_ends_df = table.lookup(make_minutes_df(7, 50_000, 49_000))
    assert (count_scanned_rows(both_ends_df), both_ends_df.count()) == (10_000, 2)


def test_small_upserts_do_not_rewrite_compacted_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "MAX_PENDING_UPSERTS", 1)
    table = KeyedTable(
        spark, str(tmp_path), ["id"], "id bigint, step bigint", col("id")
    )
    table.upsert(spark.range(20_000).selectExpr("id", "xxhash64(id) AS step"))
    for step in range(4):
        table.upsert(
            create_literal_df(spark, "id bigint, step bigint", [(step // 2, step)])
        )
    assert (
        len(list(tmp_path.glob("settled/*"))) == 1 < len(list(tmp_path.glob("*-full")))
    )
    assert table.read().count() == 20_000
    assert dict(table.read().filter("id < 2").collect()) == {0: 1, 1: 3}


def test_saved_tables_are_compressed_with_zstd(spark, tmp_path):
    Table(spark, str(tmp_path)).replace(spark.range(3).coalesce(1))
    (parquet_file,) = tmp_path.glob("*/*.parquet")
    assert pq.read_metadata(parquet_file).row_group(0).column(0).compression == "ZSTD"
