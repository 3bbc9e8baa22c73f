"""Tests for the auxiliary outputs and validation checks of batch jobs."""

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from stopwise.quality.loops import SplitLeakError, require_disjoint_splits
from stopwise.sources.literals import create_literal_df
from stopwise.sources.tables import Table


def test_loop_in_both_splits_raises_split_leak_error(spark):
    rows = [("L1", "train"), ("L2", "train"), ("L2", "test")]
    with pytest.raises(SplitLeakError, match="L2"):
        require_disjoint_splits(
            create_literal_df(spark, "no_do string, split string", rows)
        )
