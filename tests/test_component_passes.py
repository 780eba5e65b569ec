"""Tests for connected components with AQE shuffle partition coalescing disabled."""

from unittest import mock

import pytest

from lauter.operators import components
from lauter.session import preferring
from tests.support import values

CHAINS, NODES = 3, 900


@pytest.fixture
def chains(spark):
    """Yield edges linking successive nodes that have the same ID modulo CHAINS."""
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(NODES - CHAINS).selectExpr("id", f"id + {CHAINS}")


def assert_one_component_per_chain(labels_df):
    rows = values(labels_df)
    assert [node for node, _ in rows] == list(range(NODES))
    assert all(node % CHAINS == component % CHAINS for node, component in rows)
    assert len({component for _, component in rows}) == CHAINS


def test_small_graph_converges_in_two_passes(chains):
    with mock.patch.object(
        components, "checkpoint", wraps=components.checkpoint
    ) as mock_checkpoint:
        assert_one_component_per_chain(components.connected_components(chains))
    assert mock_checkpoint.call_count == 2


def test_graph_split_across_tasks_has_same_components(chains):
    with mock.patch.object(components, "_EDGES_PER_TASK", 50):
        assert_one_component_per_chain(components.connected_components(chains))
