"""Read and write login records as JSON Lines, including dumps captured from a console."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, when

from latchwork.functions.json import (
    is_single_json_object,
    to_json_line,
    parse_json_fields,
    extract_typed_fields,
)
from latchwork.schemas import LOGIN_FIELDS, LONG, layout

EXPORT_SCHEMA = layout(seq=LONG, **LOGIN_FIELDS)


def write_export(logins: DataFrame, path: str) -> None:
    """Write one line of UTF-8 JSON per login to the new directory ``path``."""
    logins.select(to_json_line(EXPORT_SCHEMA.names)).write.text(path)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export, keeping each row's raw JSON in ``line``."""
    lines = spark.read.text(path).toDF("line")
    return lines.select(from_json("line", EXPORT_SCHEMA).alias("row"), "line").select(
        "row.*", "line"
    )


def parse_dump(console_lines: DataFrame) -> DataFrame:
    """Parse the lines that start with an opening brace, dropping the rest as log noise.

    A malformed line is kept in ``raw``. In a well-formed line, a field that is missing or has
    the wrong type becomes null without affecting the other fields.
    """
    line = col("line_text")
    validated = console_lines.filter(line.startswith("{")).withColumn(
        "is_sound", is_single_json_object(line)
    )
    parsed = validated.select(
        "line_id",
        parse_json_fields(when(col("is_sound"), line), LOGIN_FIELDS).alias("members"),
        when(~col("is_sound"), line).alias("raw"),
    )
    return parsed.select(
        "line_id", *extract_typed_fields(col("members"), LOGIN_FIELDS), "raw"
    )
