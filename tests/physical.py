"""Helpers for inspecting Spark physical plans and execution metrics."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id


def _walk_plan(node) -> Iterator:
    yield node
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        children = [node.executedPlan()]
    elif name.endswith("QueryStage"):
        children = [node.plan()]
    else:
        sequences = (node.children(), node.subqueries())
        children = [
            sequence.apply(i) for sequence in sequences for i in range(sequence.size())
        ]
    for child in children:
        yield from _walk_plan(child)


def get_executed_operators(df: DataFrame) -> list[str]:
    """Execute `df` and describe each operator in the final plan. Reused subplans appear once."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return [node.simpleString(1_000) for node in _walk_plan(plan)]


def count_operators(operators: list[str], *substrings: str) -> int:
    """Count the operator descriptions that contain all `substrings`."""
    return sum(
        all(substring in operator for substring in substrings) for operator in operators
    )


def measure_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in `df` produced by the largest task of its final stage."""
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def _seq_to_list(sequence) -> list:
    return [sequence.apply(i) for i in range(sequence.size())]


def _get_sql_executions(spark: SparkSession) -> list:
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return _seq_to_list(
        spark._jsparkSession.sharedState().statusStore().executionsList()
    )


@contextmanager
def recorded_steps(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list, populated on exit, of operator descriptions for all queries run in the block."""
    last_execution_id = max(
        (execution.executionId() for execution in _get_sql_executions(spark)),
        default=-1,
    )
    operators = []
    yield operators
    status_store = spark._jsparkSession.sharedState().statusStore()
    for execution_id in (
        execution.executionId() for execution in _get_sql_executions(spark)
    ):
        if execution_id > last_execution_id:
            operators += [
                node.desc()
                for node in _seq_to_list(
                    status_store.planGraph(execution_id).allNodes()
                )
            ]


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the cumulative shuffle bytes written by the session's tasks."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executors = _seq_to_list(spark._jsc.sc().statusStore().executorList(True))
    return sum(executor.totalShuffleWrite() for executor in executors)
