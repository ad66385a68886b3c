from __future__ import annotations

import itertools
import math
import sys
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from assaylake.functions import numbers, text
from assaylake.functions.distributions import hypergeometric_sf, t_two_sided_p
from tests.brute_force import t_tail_by_quadrature
from tests.made_up import make_df


def evaluate(spark, expression, values) -> list:
    return [row[0] for row in make_df(spark, x=values).select(expression).collect()]


def parse_with_python(token: str) -> tuple[bool, float | None]:
    try:
        value = float(token)
    except ValueError:
        return False, None
    return True, None if math.isnan(value) else value


def assert_parsing_matches_python(spark, tokens: list[str]) -> None:
    parsed = evaluate(
        spark, F.struct(numbers.is_number("x"), numbers.parse_number("x")), tokens
    )
    assert dict(zip(tokens, map(tuple, parsed))) == {
        token: parse_with_python(token) for token in tokens
    }


def test_number_parsing_matches_python_for_short_tokens(spark):
    fragments = ["", "1", "07", ".", "_", "e", "-", "+", " ", "inf", "NaN", "d"]
    assert_parsing_matches_python(
        spark, sorted({*map("".join, itertools.product(fragments, repeat=4))})
    )


def test_number_parsing_matches_python_for_edge_cases(spark):
    tokens = [
        "1e400",
        "-1E-400",
        "-InFinity",
        "infinit",
        "0x1p3",
        "1f",
        "\t1.5\x0b\r",
        "1_2.3_4e-1_0",
        "NA",
    ]
    assert_parsing_matches_python(
        spark,
        [*tokens, "1_" * 50_000 + "1", "9" * 400, "0." + "3" * 400, "1e" + "9" * 30],
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.floats().map(repr) | st.text("0123456789._eE+- nafity", max_size=9),
        min_size=50,
        max_size=200,
    )
)
def test_number_parsing_matches_python_for_random_tokens(spark, tokens):
    assert_parsing_matches_python(spark, tokens)


def test_is_number_rejects_non_ascii_tokens(spark):
    tokens = [
        "\N{FULLWIDTH DIGIT ONE}",
        "\N{NO-BREAK SPACE}1",
        "1\x85",
        "\N{LATIN SMALL LETTER DOTLESS I}nf",
    ]
    assert not any(evaluate(spark, numbers.is_number("x"), tokens))


def test_whitespace_matches_unicode_definition():
    separators = set("\x1c\x1d\x1e\x1f")
    assert (
        set(text.WHITE_SPACE)
        == set(filter(str.isspace, map(chr, range(sys.maxunicode)))) - separators
    )


def test_strip_matrix_line_preserves_leading_tab(spark):
    lines = ["  \ta\t b \t\t\r", "\N{NO-BREAK SPACE}a\N{NO-BREAK SPACE}", " \t "]
    assert evaluate(spark, text.strip_matrix_line("x"), lines) == [
        "\ta\t b",
        "\N{NO-BREAK SPACE}a",
        "",
    ]


def test_strip_name_suffix_removes_only_last_numeric_suffix(spark):
    cases = {"x(1)(2)": "x(1)", "x (3)": "x ", "(12)": ""} | {
        name: name for name in ("PC(16:0)", "(1)x", "x(1)\x85")
    }
    assert evaluate(spark, text.strip_name_suffix("x"), list(cases)) == list(
        cases.values()
    )


def test_floor_to_multiple_handles_negative_and_extreme_values(spark):
    cases = {
        -1.0: -2.0,
        -2.0: -2.0,
        -1e-20: -2.0,
        0.0: 0.0,
        3.999: 2.0,
        4.0: 4.0,
        1e300: 1e300,
    }
    assert evaluate(
        spark, numbers.floor_to_multiple(F.col("x"), 2), list(cases)
    ) == list(cases.values())


def test_t_two_sided_p_matches_numerical_integration(spark):
    t_values = [0, 1e-8, 0.3, -1.0, 1.7, 1.8, 4.0, -12.0, 30.0]
    dof_values = [1, 2, 2.37, 9.5, 119, 123, 5000.5]
    cases = list(itertools.product(t_values, dof_values))
    input_df = make_df(
        spark, t=[float(t) for t, _ in cases], df=[float(dof) for _, dof in cases]
    )
    actual = [
        row[0]
        for row in input_df.select(t_two_sided_p(F.col("t"), F.col("df"))).collect()
    ]
    assert actual == pytest.approx(
        [t_tail_by_quadrature(*case) for case in cases], rel=1e-10, abs=0
    )


def test_t_two_sided_p_converges_to_normal_and_propagates_nulls(spark):
    input_df = make_df(
        spark, t=[1.7, 1.96, 6.0, None, 1.0], df=[1e9, 1e9, 1e9, 5.0, None]
    )
    actual = [
        row[0]
        for row in input_df.select(t_two_sided_p(F.col("t"), F.col("df"))).collect()
    ]
    assert actual[:3] == pytest.approx(
        [math.erfc(t / math.sqrt(2)) for t in (1.7, 1.96, 6.0)], rel=1e-5
    )
    assert actual[3:] == [None, None]


def test_hypergeometric_sf_matches_exact_fractions(spark):
    cases = [
        (0, 3, 0, 9),
        (3, 3, 9, 9),
        (2, 5, 4, 20),
        (4, 8, 6, 10),
        (150, 400, 900, 5000),
        (1, 400, 2, 5000),
    ]
    input_df = spark.createDataFrame(
        cases, "hits long, drawn long, marked long, total long"
    )
    actual = [
        row[0]
        for row in input_df.select(
            hypergeometric_sf(*map(F.col, input_df.columns))
        ).collect()
    ]
    expected = [
        Fraction(
            sum(math.comb(m, i) * math.comb(total - m, n - i) for i in range(k, n + 1)),
            math.comb(total, n),
        )
        for k, n, m, total in cases
    ]
    assert actual == pytest.approx(list(map(float, expected)), rel=1e-11, abs=0)
