"""Fixtures for the corpus operators."""

import pytest

from shoplake.operators.skew import BROADCAST_BYTES_SETTING, CROWDED_ROWS_SETTING
from shoplake.session import using_settings
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns


@pytest.fixture
def odd_docs(spark):
    return with_clashing_columns(documents(spark, make_edge_case_rows()))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def large_table_plans(spark):
    """Force large-table query plans on small inputs by disabling broadcast joins and lowering the skew threshold."""
    settings = {
        BROADCAST_BYTES_SETTING: 0,
        CROWDED_ROWS_SETTING: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with using_settings(spark, settings):
        yield
