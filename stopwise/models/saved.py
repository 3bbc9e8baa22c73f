"""Shared helpers for saved models, which are small tables sent in full to every task."""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame

from stopwise.sources.schemas import require_columns


class InvalidModelError(ValueError):
    """Raised when a saved model cannot be used for scoring."""


def collect_model(
    model_df: DataFrame, columns: Collection[str], max_rows: int
) -> pa.Table:
    """Collect a model table to the driver, raising if it has more than `max_rows` rows."""
    table = (
        require_columns(model_df, columns)
        .select(*columns)
        .limit(max_rows + 1)
        .toArrow()
    )
    if table.num_rows > max_rows:
        raise InvalidModelError(f"The model has more than {max_rows} rows.")
    return table
