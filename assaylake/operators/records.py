"""Parse text lines into typed records.

Validation steps keep rejected lines and set their ``reason``, unless an earlier step already set it.
One validated DataFrame therefore provides both the rows to load and the lines to quarantine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.numbers import is_number, cast_number, parse_number
from assaylake.functions.text import split_csv_line
from assaylake.operators.reshape import optimization_barrier

BAD_ENCODING = "bad_encoding"
FIELD_COUNT = "field_count"
BAD_NUMBER = "bad_number"


def header_lines(lines_df: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines_df.where(F.col("line_no") == 1)


def body_lines(lines_df: DataFrame) -> DataFrame:
    """Return all lines except the headers."""
    return lines_df.where(F.col("line_no") > 1)


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set ``reason`` on records that match ``condition`` and have not already been rejected."""
    reason_expr = F.when(condition, reason)
    if "reason" in df.columns:
        reason_expr = F.coalesce("reason", reason_expr)
    return df.withColumn("reason", reason_expr)


def reject_invalid_utf8(lines_df: DataFrame) -> DataFrame:
    """Reject lines that are not valid UTF-8. Repairing them could make distinct ids collide."""
    return reject_where(lines_df, ~F.is_valid_utf8("line"), BAD_ENCODING)


def get_accepted_records(df: DataFrame) -> DataFrame:
    """Return the records that passed validation, without their raw text."""
    return df.where(F.col("reason").isNull()).drop("reason", "line")


def get_rejected_records(df: DataFrame) -> DataFrame:
    """Return the records that failed validation."""
    return df.where(F.col("reason").isNotNull())


def parse_csv_fields(lines_df: DataFrame, field_names: Sequence[str]) -> DataFrame:
    """Parse body lines as CSV, assigning ``field_names`` by position and ignoring the header."""
    split_df = body_lines(lines_df).withColumn(
        "_fields", optimization_barrier(split_csv_line("line"))
    )
    parsed_df = split_df.withColumns(
        {name: F.get("_fields", index) for index, name in enumerate(field_names)}
    )
    return reject_where(
        reject_invalid_utf8(parsed_df),
        F.size("_fields") != len(field_names),
        FIELD_COUNT,
    ).drop("_fields")


def null_sentinels(df: DataFrame, sentinels: Mapping[str, str]) -> DataFrame:
    """Replace each column's missing-value sentinel with null. Matching is case-sensitive."""
    return df.withColumns(
        {
            column: F.nullif(F.col(column), F.lit(sentinel))
            for column, sentinel in sentinels.items()
        }
    )


def cast_or_reject(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to double, rejecting rows with any non-null value that is not numeric."""
    any_invalid = reduce(or_, (~is_number(column) for column in columns))
    validated_df = reject_where(df, any_invalid, BAD_NUMBER)
    return validated_df.withColumns(
        {column: parse_number(column) for column in columns}
    )


def cast_or_drop_cell(
    cells_df: DataFrame, text_column: str, numeric_column: str
) -> DataFrame:
    """Replace a string column with a numeric one, dropping non-numeric rows. ``nan`` is kept as null."""
    return (
        cells_df.where(is_number(text_column))
        .withColumn(numeric_column, cast_number(text_column))
        .drop(text_column)
    )
