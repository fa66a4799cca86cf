"""Validate user-supplied SQL and run it against named DataFrames."""

import re
from collections.abc import Collection, Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from latchwork.errors import StatementError

DEFAULT_LIMIT = 5

STREAM_NAMES = (
    "user_stream",
    "login_stream",
    "user_department_stream",
    "user_activity_stream",
    "filtered_user_activity",
)

# Maps each queryable table to its changelog and key column.
KEYED_TABLES = {
    "department_table": ("department_events", "department_id"),
    "country_risk_table": ("country_risk_events", "country"),
}

# EMIT CHANGES is accepted only for readability; the entry point decides if a query is continuous.
_EMIT_CHANGES_PATTERN = re.compile(
    r"\s+EMIT\s+CHANGES(?=(\s+LIMIT\s+\w+)?\Z)", re.IGNORECASE
)

# Parsed plan nodes that run external programs, generate relations or build identifiers dynamically.
_DISALLOWED_NODES = {
    "ScriptTransformation": "a script",
    "UnresolvedInlineTable": "VALUES",
    "ResolvedInlineTable": "VALUES",
    "LocalRelation": "VALUES",
    "UnresolvedTableValuedFunction": "a table function",
    "PlanWithUnresolvedIdentifier": "IDENTIFIER",
    "ExpressionWithUnresolvedIdentifier": "IDENTIFIER",
}
_DISALLOWED_FUNCTIONS = ("reflect", "try_reflect", "java_method")


class Statement:
    """A single read-only SELECT over the allowed streams and tables. Other SQL is rejected.

    Validation walks the unresolved plan from Spark's parser before anything is analyzed or run,
    so it cannot be bypassed with casing, comments, quoting or nesting. ``names`` holds the streams
    and tables that the query reads.
    """

    def __init__(self, spark: SparkSession, text: str):
        self._spark = spark
        self._is_a = spark._jvm.py4j.reflection.TypeUtil.isInstanceOf
        self.text = _EMIT_CHANGES_PATTERN.sub("\n", text.rstrip("; \t\r\n"))
        self.names: set[str] = set()
        self._selects = False
        try:
            self._plan = (
                spark._jsparkSession.sessionState().sqlParser().parseQuery(self.text)
            )
        except ParseException as error:
            raise StatementError(f"only a single SELECT can be run: {error}") from error
        self._check(self._plan, defined=())
        if not self._selects:
            raise StatementError("only a SELECT can be run")

    def has_limit(self) -> bool:
        """Return whether the query has a top-level LIMIT, ignoring limits in subqueries."""
        plan = self._plan
        while plan.nodeName() == "UnresolvedWith":
            plan = plan.child()
        return plan.nodeName() in ("GlobalLimit", "LimitAll")

    def over(self, dataframes: Mapping[str, DataFrame]) -> DataFrame:
        """Resolve the query against the named ``dataframes``, leaving session views unchanged."""
        if not self.names:
            return self._spark.sql(self.text)
        referenced_dfs = {name: dataframes[name] for name in sorted(self.names)}
        ctes = ", ".join(
            f"{name} AS (SELECT * FROM {{{name}}})" for name in referenced_dfs
        )
        query = self.text.replace("{", "{{").replace("}", "}}")
        return self._spark.sql(f"WITH {ctes} ({query}\n)", **referenced_dfs)

    def _check(self, node: JavaObject, defined: Collection[str]) -> None:
        """Validate a node recursively. ``defined`` holds the CTE names in scope."""
        if self._is_a("scala.collection.Iterable", node):
            children = _iterate_java(node.iterator())
        elif not self._is_a("scala.Product", node):
            return
        elif (node_type := node.productPrefix()) == "UnresolvedWith":
            defined = self._check_definitions(node, defined)
            children = [node.child()]
        else:
            self._check_kind(node, node_type, defined)
            children = _iterate_java(node.productIterator())
        for child in children:
            if isinstance(child, JavaObject):
                self._check(child, defined)

    def _check_definitions(
        self, with_clause: JavaObject, defined: Collection[str]
    ) -> Collection[str]:
        for cte in _iterate_java(with_clause.cteRelations().iterator()):
            extended_scope = [*defined, self._normalized(cte._1())]
            self._check(
                cte._2(), extended_scope if with_clause.allowRecursion() else defined
            )
            defined = extended_scope
        return defined

    def _check_kind(
        self, node: JavaObject, node_type: str, defined: Collection[str]
    ) -> None:
        self._selects |= node_type in ("Project", "Aggregate")
        if node_type in _DISALLOWED_NODES:
            raise StatementError(
                f"a statement cannot use {_DISALLOWED_NODES[node_type]}"
            )
        if node_type == "UnresolvedFunction":
            name = node.nameParts().mkString(".").lower()
            if name in _DISALLOWED_FUNCTIONS or "." in name:
                raise StatementError(f"a statement cannot call {name}")
        elif node_type == "UnresolvedRelation":
            name_parts = node.multipartIdentifier()
            name = self._normalized(name_parts.mkString("."))
            if name_parts.size() > 1 or name not in (
                *defined,
                *STREAM_NAMES,
                *KEYED_TABLES,
            ):
                raise StatementError(f"{name} is none of the streams and tables")
            if name not in defined:
                self.names.add(name)

    def _normalized(self, name: str) -> str:
        return (
            name
            if self._spark.conf.get("spark.sql.caseSensitive") == "true"
            else name.lower()
        )


def has_streaming_aggregate(df: DataFrame) -> bool:
    """Return whether the analyzed plan aggregates a stream, so emitted rows may be updated."""
    plans = [df._jdf.queryExecution().analyzed()]
    for plan in plans:
        plans += _iterate_java(plan.children().iterator())
    return any(plan.nodeName() == "Aggregate" and plan.isStreaming() for plan in plans)


def _iterate_java(iterator: JavaObject) -> Iterator:
    while iterator.hasNext():
        yield iterator.next()
