"""Test that incremental results are unaffected by batching, redelivery and interruptions."""

import shutil

import pyarrow.parquet as pq
import pytest

from stopwise.incremental import keyed
from stopwise.sources.tables import Table
from tests.compare import get_physical_plan


def test_lookup_prefilters_large_table_without_dropping_matches(
    spark, tmp_path, monkeypatch, as_if_large
):
    monkeypatch.setattr(keyed, "MIN_SIFTED_BYTES", 0)
    monkeypatch.setattr(keyed, "SIEVE_WORDS", 64)
    table = keyed.KeyedTable(spark, str(tmp_path), ["id"], "id bigint, value bigint")
    table.upsert(spark.range(20_000).selectExpr("id", "id AS value"))
    table.upsert(spark.range(0, 20_000, 200).selectExpr("id", "-id AS value"))
    keys_df = spark.range(0, 21_000, 100).selectExpr("int(id) AS id")
    result_df = table.lookup(keys_df)
    assert "_bits" in get_physical_plan(result_df)
    assert sorted(result_df.collect()) == [
        (n, n if n % 200 else -n) for n in range(0, 20_000, 100)
    ]
    assert keyed._prefilter_by_keys(table.read(), keys_df).count() < 2000
