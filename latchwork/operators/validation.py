"""Required-field validation for records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from latchwork.functions.values import all_not_null, concat_matching_names
from latchwork.sources.tables import read_events, write_parquet


def missing_fields(required_cols: Collection[str]) -> Column:
    """Return the comma-separated names of null required fields. Empty strings and NaN count as present."""
    return concat_matching_names({name: col(name).isNull() for name in required_cols})


def split_incomplete(
    df: DataFrame, required_cols: Collection[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into unchanged complete rows and incomplete rows with a ``missing_fields`` column."""
    is_complete = all_not_null(required_cols)
    incomplete_df = df.filter(~is_complete).withColumn(
        "missing_fields", missing_fields(required_cols)
    )
    return df.filter(is_complete), incomplete_df


def validate_and_write(
    df: DataFrame, required_cols: Collection[str], path: str
) -> tuple[DataFrame, DataFrame]:
    """Write the outputs of ``split_incomplete`` to ``valid`` and ``quarantine`` under ``path``.

    Returns both DataFrames, read back from storage.
    """

    def write_and_reload(output_df: DataFrame, name: str) -> DataFrame:
        write_parquet(output_df, f"{path}/{name}")
        return read_events(df.sparkSession, f"{path}/{name}", output_df.schema)

    complete_df, incomplete_df = split_incomplete(df, required_cols)
    return write_and_reload(complete_df, "valid"), write_and_reload(
        incomplete_df, "quarantine"
    )
