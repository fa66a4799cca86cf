"""Looking at the plans that a piece of code has run."""

from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame

from latchwork.plans import scratch


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan as ``explain`` prints it."""
    with redirect_stdout(StringIO()) as printed:
        rows.explain()
    return printed.getvalue()


@contextmanager
def joins_of_stored_steps() -> Iterator[list[str]]:
    """A list that, after the block, has a line for each join in the results that it stored."""
    joins: list[str] = []
    with patch.object(scratch, "write_parquet", wraps=scratch.write_parquet) as write:
        yield joins
    for call in write.call_args_list:
        joins += [
            line
            for line in get_physical_plan(call.args[0]).splitlines()
            if "Join" in line
        ]
