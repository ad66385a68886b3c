"""String parsing and formatting expressions for the delivery file formats."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Null marker used in text exports.
NULL_TEXT = "None"

_MAX_LENGTH = 1 << 30


def split_csv_line(line: Column | str) -> Column:
    """Trim a line and split it on commas. Quotes are treated as literals, and individual fields are not trimmed."""
    return F.split(F.btrim(line, F.lit(WHITE_SPACE)), ",")


def strip_matrix_line(col_name: str) -> Column:
    """Strip leading spaces and trailing whitespace. Leading tabs are kept because they mark an empty first field."""
    return F.ltrim(F.expr(f"trim(TRAILING '{WHITE_SPACE}' FROM {col_name})"))


def first_field(line: Column | str) -> Column:
    """Return the first tab-separated field without splitting the rest of a wide line."""
    return F.substring_index(line, "\t", 1)


def remaining_fields(line: Column | str) -> Column:
    """Return all tab-separated fields after the first."""
    return F.slice(F.split(line, "\t"), 2, _MAX_LENGTH)


def count_occurrences(text: Column | str, character: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def is_sample_id(text: Column | str) -> Column:
    """Check whether ``text`` has the form ``<subject>-<visit>``. Either side may be empty."""
    return count_occurrences(text, "-") == 1


def split_sample_id(sample_id: Column | str) -> dict[str, Column]:
    """Split a valid sample id into ``subject_id`` and ``visit_id`` string columns."""
    return {
        "subject_id": F.substring_index(sample_id, "-", 1),
        "visit_id": F.substring_index(sample_id, "-", -1),
    }


def split_multi_value(text: Column | str) -> Column:
    """Split a pipe-delimited string, keeping empty items. An empty string yields one empty item."""
    return F.split(text, r"\|")


def item_or_empty(items: Column | str, index: Column | str) -> Column:
    """Return the item at a zero-based index, or an empty string if the index is out of bounds."""
    return F.coalesce(F.get(items, index), F.lit(""))


def strip_name_suffix(name: Column | str) -> Column:
    """Remove one trailing parenthesized number from a metabolite name. The suffix only disambiguates peaks."""
    return F.regexp_replace(name, r"\([0-9]+\)\z", "")


def strip_carriage_return(line: Column | str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.regexp_replace(line, r"\r\z", "")


def to_unquoted_field(text: Column, separators: str = "\t\n\r") -> Column:
    """Return ``text`` for unquoted output. Fail the job if it contains a separator, which would not round-trip."""
    error = F.raise_error(
        F.concat(F.lit("cannot export text that holds a tab or line break: "), text)
    )
    return F.when(reduce(or_, map(text.contains, separators)), error).otherwise(text)


def to_tsv_line(*columns: Column) -> Column:
    """Format the columns as an unquoted TSV line, writing nulls as ``NULL_TEXT``.

    Only the first field may contain tabs, since the line can still be parsed by splitting from the right.
    """
    first, *others = (
        F.coalesce(column.cast("string"), F.lit(NULL_TEXT)) for column in columns
    )
    return F.concat_ws(
        "\t", to_unquoted_field(first, "\n\r"), *map(to_unquoted_field, others)
    )
