"""Helpers for unioning DataFrames from multiple producers."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_tagged(tag_col: str, /, **dfs: DataFrame) -> DataFrame:
    """Union batch or streaming DataFrames with the same columns, naming each source in ``tag_col``.

    Duplicates are kept, as they are on a topic with multiple producers.
    """
    return union_all(
        df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items()
    )
