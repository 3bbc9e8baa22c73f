"""Compare feature vector assembly, PCA and quantile scaling against NumPy references."""

import numpy as np
import pytest

from stopwise.features.scaling import QuantileScaler
from stopwise.plans import features_sql, transforms
from stopwise.settings import FEATURES
from stopwise.sources.literals import create_literal_df
from tests.compare import run_sql


def test_principal_components_match_train_covariance_eigenvectors(spark, small_dir):
    design_matrix = (
        run_sql(features_sql.DESIGN_MATRIX, small_dir).to_pandas().sort_values("row_id")
    )
    features = design_matrix[list(FEATURES)]
    is_train = design_matrix.split == "train"
    scaled = (
        (features - features[is_train].mean()) / features[is_train].std(ddof=0)
    ).fillna(0)
    eigenvectors = np.linalg.eigh(scaled[is_train].cov())[1][:, ::-1][:, :15]
    eigenvectors *= np.sign(eigenvectors[np.abs(eigenvectors).argmax(0), range(15)])
    actual_pdf = (
        transforms.principal_components(spark, small_dir)
        .toPandas()
        .sort_values("row_id")
    )
    np.testing.assert_allclose(
        actual_pdf.filter(like="pc_"), scaled @ eigenvectors, atol=1e-7
    )


def test_quantile_scaler_handles_out_of_range_values_and_all_null_train_column(
    spark, tmp_path
):
    schema = "constant double, unknown double"
    train_df = create_literal_df(spark, schema, [(5.0, None)] * 3)
    QuantileScaler.fit(train_df, train_df.columns, str(tmp_path))
    test_df = create_literal_df(
        spark, schema, [(4.0, 1.0), (5.0, 1.0), (6.0, 1.0), (None, None)]
    )
    scaled_rows = QuantileScaler.load(spark, str(tmp_path)).apply(test_df).collect()
    assert [row.constant_uniform for row in scaled_rows] == [0, 0.5, 1, None]
    assert {(row.unknown_uniform, row.unknown_normal) for row in scaled_rows} == {
        (None, None)
    }
