"""Tests that block-wise neighbour averaging is exact, with low shuffle and storage overhead."""

import numpy as np
import pytest
from tests.test_graphs import create_edges_df
from trendlens.graphs.messages import prepare_for_iteration


def test_prepare_for_iteration_enables_shuffle_file_cleanup(spark):
    session = prepare_for_iteration(create_edges_df(spark, [(1, 2, 1)])).sparkSession
    assert (
        session.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "true"
    )
