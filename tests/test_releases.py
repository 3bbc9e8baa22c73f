"""Tests that saved features and models are not accidentally refitted or reused."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit

from stopwise.functions.times import parse_time
from stopwise.models import catalog
from stopwise.plans import common_sql
from stopwise.sources.tables import Table, publish
from tests import brute_force
from tests.compare import run_sql

SMALL_TREE_CONFIG = replace(
    catalog.ABSOLUTE_TREES, n_trees=8, max_depth=3, learning_rate=0.3
)
FITTED_FEATURES = [
    "segment_volatility",
    "segment_id_code",
    "trip_id_code",
    "bus_encoded",
]
DWELL_COLUMN = "time_since_prev_arrival_sec"


def load_clean_rows(data_dir):
    pdf = run_sql(f"{common_sql.WITH_CLEAN} FROM clean", data_dir).to_pandas()
    pdf = pdf.sort_values(["departure_time", "row_id"]).set_index("row_id")
    dwell_time = pdf.departure_time - pdf.groupby("bus_body_no").arrival_time.shift()
    return pdf.assign(dwell=dwell_time.dt.total_seconds().clip(0, 86400))


def compute_fitted_features(train_pdf, pdf, smoothing=20):
    def label_encode(column):
        code_by_value = {
            value: code
            for code, value in enumerate(sorted(set(train_pdf[column].dropna())))
        }
        return pdf[column].map(code_by_value).fillna(-1)

    y_by_bus = train_pdf.groupby("bus_body_no").y
    global_mean = train_pdf.y.mean()
    volatility = pdf.segment_id.map(train_pdf.groupby("segment_id").y.std()).fillna(
        train_pdf.y.std()
    )
    bus_encoded = pdf.bus_body_no.map(
        (y_by_bus.sum() + smoothing * global_mean) / (y_by_bus.size() + smoothing)
    )
    return np.column_stack(
        [
            volatility,
            label_encode("segment_id"),
            label_encode("trip_id"),
            bus_encoded.fillna(global_mean),
        ]
    )


def predict_tree_seconds(data_dir, features_pdf):
    nodes = pd.read_parquet(f"{data_dir}/tree_nodes.parquet")
    return brute_force.log_to_seconds(brute_force.predict_trees(nodes, features_pdf))


def test_parse_time_with_custom_format(spark):
    raw_col = explode(
        lit([" 08/03/2026 02:30:05.25", "30/02/2026 08:00:00.00", "2026-03-08"])
    )
    parsed_col = parse_time(col("col"), "dd/MM/yyyy HH:mm:ss.SS").cast("string")
    actual = spark.range(1).select(raw_col).select(parsed_col).collect()
    assert [row[0] for row in actual] == ["2026-03-08 02:30:05.25", None, None]
