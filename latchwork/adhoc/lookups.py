"""Split trailing lookup joins off a streaming query so they can be applied per micro-batch."""

from collections.abc import Callable

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from latchwork.adhoc.statements import has_streaming_aggregate


def has_only_trailing_lookups(query: DataFrame) -> bool:
    """Return whether a query is append-only and reads static tables only in trailing left joins.

    Left joins preserve every row, so they add no predicate that could be pushed down to the
    stream. An empty table also never lets Spark skip the stream, which must be consumed for its
    state to be committed.
    """
    plan = _pruned_plan(query)
    # Only streaming plans reseed random expressions per batch, and a subquery may read a table.
    if not plan.deterministic() or plan.subqueriesAll().nonEmpty():
        return False
    trailing_nodes, upstream_plan = _split_trailing_nodes(plan)
    return (
        bool(trailing_nodes)
        and not _reads_table(upstream_plan)
        and not has_streaming_aggregate(query)
    )


def split_lookups(
    query: DataFrame,
) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Split a query into a stream and a function that applies its lookups to each micro-batch.

    The query must satisfy ``has_only_trailing_lookups``.
    """
    trailing_nodes, stream_plan = _split_trailing_nodes(_pruned_plan(query))

    def apply_lookups(batch_df: DataFrame) -> DataFrame:
        plan = _alias_batch_as_stream(stream_plan, batch_df)
        for node in reversed(trailing_nodes):
            plan = node.withNewChildren(node.children().updated(0, plan))
        return _plan_to_dataframe(batch_df.sparkSession, plan)

    return _plan_to_dataframe(query.sparkSession, stream_plan), apply_lookups


def _pruned_plan(query: DataFrame) -> JavaObject:
    """Return the analyzed plan with CTEs inlined and unused columns pruned."""
    rules = query.sparkSession._jvm.org.apache.spark.sql.catalyst.optimizer
    inlined_plan = rules.InlineCTE(False, False).apply(
        query._jdf.queryExecution().analyzed()
    )
    return rules.ColumnPruning.apply(inlined_plan)


def _split_trailing_nodes(plan: JavaObject) -> tuple[list[JavaObject], JavaObject]:
    """Return the trailing lookup joins and projections, root first, and the subplan below them."""
    trailing_nodes = []
    while _reads_table(plan) and (
        plan.nodeName() == "Project" or _is_lookup_join(plan)
    ):
        trailing_nodes.append(plan)
        plan = plan.children().head()
    return trailing_nodes, plan


def _is_lookup_join(plan: JavaObject) -> bool:
    is_left_join = plan.nodeName() == "Join" and plan.joinType().sql() == "LEFT OUTER"
    return is_left_join and not plan.right().isStreaming()


def _reads_table(plan: JavaObject) -> bool:
    leaves = plan.collectLeaves()
    return not all(leaves.apply(i).isStreaming() for i in range(leaves.size()))


def _alias_batch_as_stream(stream_plan: JavaObject, batch_df: DataFrame) -> JavaObject:
    """Alias a batch's columns to the stream's expression ids, which downstream nodes reference."""
    jvm = batch_df.sparkSession._jvm
    batch_plan = batch_df._jdf.queryExecution().analyzed()
    catalyst = jvm.org.apache.spark.sql.catalyst
    aliases = []
    no_metadata = jvm.scala.Option.empty(), jvm.PythonUtils.toSeq([])
    for i in range(len(batch_df.columns)):
        batch_attr = batch_plan.output().apply(i)
        stream_attr = stream_plan.output().apply(i)
        alias_args = stream_attr.name(), stream_attr.exprId(), stream_attr.qualifier()
        aliases.append(
            catalyst.expressions.Alias(batch_attr, *alias_args, *no_metadata)
        )
    return catalyst.plans.logical.Project(jvm.PythonUtils.toSeq(aliases), batch_plan)


def _plan_to_dataframe(spark: SparkSession, plan: JavaObject) -> DataFrame:
    dataset_class = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_class.ofRows(spark._jsparkSession, plan), spark)
