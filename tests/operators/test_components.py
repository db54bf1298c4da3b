"""Tests for connected components against a pure-Python reference implementation."""

import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import spark_partition_id

from filmloom.operators.components import (
    connected_components,
    extend_components,
    rename_nodes,
)
from filmloom.operators.shaping import create_small_dataframe
from filmloom.workspace import stage
from tests.physical import measure_largest_task_share

_RNG = random.Random(8)
GRAPHS = {
    "long_chain": [(node, node + 1) for node in range(400)],
    "star": [(0, node) for node in range(1, 300)] * 2,
    "sparse": [(_RNG.randrange(300), _RNG.randrange(300)) for _ in range(140)],
    "only_loops_and_nulls": [(1, 1), (2, None), (None, None)],
}


def compute_reference_components(edges):
    components = []
    for edge in (
        set(edge) for edge in edges if None not in edge and edge[0] != edge[1]
    ):
        overlapping = [component for component in components if component & edge]
        components = [c for c in components if c not in overlapping] + [
            edge.union(*overlapping)
        ]
    return {frozenset(component) for component in components}


def collect_component_groups(components_df) -> set[frozenset]:
    members = defaultdict(list)
    for node, component in components_df.collect():
        members[component].append(node)
    assert all(
        label in nodes and len(set(nodes)) == len(nodes)
        for label, nodes in members.items()
    )
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("shape", GRAPHS)
def test_connected_components_match_reference(spark, shape):
    edges_df = create_small_dataframe(spark, GRAPHS[shape], "a bigint, b bigint")
    assert collect_component_groups(
        connected_components(edges_df)
    ) == compute_reference_components(GRAPHS[shape])


def test_labelling_large_component_avoids_task_skew(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    edges_df = spark.range(30_000).selectExpr("id % 10 AS a", "10 + id DIV 10 AS b")
    labels_df = connected_components(edges_df, hot_key_rows=100).where("component >= 0")
    assert labels_df.groupBy("component").count().drop("component").collect() == [
        (3_010,)
    ]
    assert measure_largest_task_share(labels_df) < 0.35


@pytest.mark.parametrize(
    ("earlier", "later", "expected"),
    [
        (
            [(1, 2), (2, 3), (4, 5), (6, 7), (8, 9)],
            [(3, 4), (1, 3), (7, 10), (11, 12), (13, 13)],
            [{1, 2, 3, 4, 5}, {6, 7, 10}, {8, 9}, {11, 12}],
        ),
        ([], [(1, 2)], [{1, 2}]),
        ([(1, 2)], [], [{1, 2}]),
    ],
)
def test_incremental_edges_merge_extend_and_add_components(
    spark, earlier, later, expected
):
    earlier, later = (
        create_small_dataframe(spark, edges, "a bigint, b bigint")
        for edges in (earlier, later)
    )
    extended_df = extend_components(connected_components(earlier), later)
    assert collect_component_groups(extended_df) == set(map(frozenset, expected))


@pytest.mark.parametrize("ends", [("a", "b"), ("b", "a")])
def test_relabelling_star_graph_avoids_task_skew(spark, configure, ends):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    edges_df = stage(spark.range(1, 4_000).selectExpr("id", "0L").toDF(*ends), "star")
    labels_df = stage(
        spark.range(4_000).selectExpr("id AS node", "0L AS component"), "names"
    )
    relabelled_df = rename_nodes(edges_df, ["a", "b"], labels_df, hub_rows=100)
    partition_counts = (
        relabelled_df.groupBy(spark_partition_id(), "a", "b").count().collect()
    )
    assert {(row.a, row.b) for row in partition_counts} == {(0, 0)}
    assert sum(row["count"] for row in partition_counts) == 3_999
    assert max(row["count"] for row in partition_counts) < 1_200
