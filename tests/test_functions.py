import itertools
import math
import re
from datetime import datetime, timedelta
from math import inf, nan

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from subpop.functions import vectors
from subpop.functions.clock import wall_clock_seconds
from subpop.functions.literals import classify_line, parse_number
from subpop.functions.normal import normal_cdf, weighted_density
from subpop.functions.numbers import (
    floor_to,
    is_finite,
    power_of_two_at_most,
    format_shortest,
)

fast_hypothesis_settings = settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def x():
    return col("x")


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def evaluate(request, table, configure):
    """Return a function that evaluates an expression of ``x`` per input, with ANSI on and off."""
    configure("spark.sql.ansi.enabled", request.param)

    def evaluate_expression(expression, inputs, data_type="double"):
        df = table([(value,) for value in inputs], f"x {data_type}").coalesce(1)
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_is_finite_rejects_nan_and_infinity(evaluate):
    inputs = [0.0, -1.7e308, nan, inf, -inf, None]
    assert evaluate(is_finite(x()), inputs) == [True, True, False, False, False, None]


def test_weighted_density(evaluate):
    assert evaluate(weighted_density(x(), 8, 2, 1), [4.0]) == pytest.approx(
        [0.026995483], abs=1e-9
    )
    assert evaluate(weighted_density(x(), x(), lit(0.01), 2), [4.0]) == pytest.approx(
        [79.788456]
    )


def test_normal_cdf_is_accurate_in_extreme_lower_tail(evaluate):
    inputs = [*np.linspace(-37, 10, 941).tolist(), -1e200, 1e200, -inf, inf]
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in inputs]
    assert evaluate(normal_cdf("x"), inputs) == pytest.approx(
        expected, rel=1e-12, abs=0
    )


def test_floor_to_rounds_toward_negative_infinity_in_double_arithmetic(evaluate):
    inputs = [0.9999, -1.2341, 1.005, -0.0, 1e30, 1.7e308, -inf, None]
    floored = evaluate(floor_to(x()), inputs)
    assert floored == [
        0.999,
        -1.235,
        1.004,
        0.0,
        1e30 * 1000 / 1000,
        1.7e308,
        -inf,
        None,
    ]
    assert math.copysign(1, floored[3]) == 1
    assert evaluate(floor_to(x(), 1), [2.78]) == [2.7]


def test_format_shortest_uses_fewest_digits_for_large_numbers(evaluate):
    inputs = [
        100.0,
        0.25,
        0.001,
        9999999.999,
        1e7,
        -1.25e7,
        2e23,
        2.82879384806159e17,
        1e100,
    ]
    assert evaluate(format_shortest(x()), inputs) == (
        "100.0 0.25 0.001 9999999.999 1.0E7 -1.25E7 2.0E23 2.82879384806159E17 1.0E100".split()
    )


def test_format_shortest_matches_python_repr_for_three_decimals(evaluate):
    thousandths = [
        *range(3000),
        *np.random.default_rng(0).integers(-(10**10), 10**10, 3000),
    ]
    inputs = [int(number) / 1000 for number in thousandths]
    assert evaluate(format_shortest(x()), inputs) == list(map(repr, inputs))


@fast_hypothesis_settings
@given(st.lists(st.floats(5e-324, 1e290), min_size=50, max_size=100))
def test_power_of_two_at_most_returns_largest_power_not_above_input(evaluate, inputs):
    inputs += [1.0, math.nextafter(1, 0), math.nextafter(1, 2), 5e-324, 1.5e-323]
    expected = [math.ldexp(1, math.frexp(value)[1] - 1) for value in inputs]
    assert evaluate(power_of_two_at_most(x()), inputs) == expected


@fast_hypothesis_settings
@given(
    st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=20, max_size=40)
)
def test_parse_number_round_trips_finite_doubles(evaluate, numbers):
    formatters = [repr, float.hex, " {:+.17E}d\r".format, "\t{:.1100f}".format]
    lines = [formatter(number) for formatter in formatters for number in numbers]
    assert evaluate(parse_number(x()), lines, "string") == numbers * len(formatters)


def test_classify_line(evaluate):
    # The malformed lines are synthetic test data.
    examples = {
        "number": [
            "7",
            "7.",
            ".5",
            "007.5",
            "1E-3",
            "0x1.8p3",
            "1.5f",
            " -4\r",
            "1e-999",
        ],
        "non_finite": ["NaN", "-Infinity", "+NaN ", "1e999", "0x1p1024d"],
        "blank": ["", " ", "\t\r", "\x00"],
        "malformed": [*"inf nan NaNd 1_000 1,5 . 1e 0x10 ٣".split(), "\xa01", "1\x85"],
    }
    for kind, lines in examples.items():
        assert evaluate(classify_line(x(), parse_number(x())), lines, "string") == [
            kind
        ] * len(lines)


def test_parse_number_matches_literal_grammar_on_short_lines(evaluate):
    decimal = r"(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    hexadecimal = r"0[xX]([\da-fA-F]+\.?[\da-fA-F]*|\.[\da-fA-F]+)[pP][+-]?\d+"
    grammar = re.compile(rf" *[+-]?(({decimal}|{hexadecimal})[dDfF]?|NaN|Infinity) *")
    tokens = ["", " ", "-", "1", ".", "e", "0x", "p", "f", "NaN", "inf", "INFINITY"]
    lines = sorted({"".join(parts) for parts in itertools.product(tokens, repeat=4)})
    accepted = evaluate(parse_number(x()).isNotNull(), lines, "string")
    assert list(itertools.compress(lines, accepted)) == list(
        filter(grammar.fullmatch, lines)
    )


def test_parse_number_does_not_truncate_long_lines(evaluate):
    lines = ["0" * 200_000 + "7", "1" * 200_000 + "x", " " * 200_000 + "x"]
    assert evaluate(parse_number(x()), lines, "string") == [7.0, None, None]


def test_vector_predicates_check_every_element(evaluate):
    inputs = [[1.0, 0.0], [-1.0, 2.0], [1.0, None], [nan], [1.0, inf], [-inf], [], None]
    assert (
        evaluate(vectors.all_finite(x()), inputs, "array<double>")
        == [True] * 2 + [False] * 6
    )
    assert (
        evaluate(vectors.all_non_negative(x()), inputs, "array<double>")
        == [True] + [False] * 7
    )


def test_normalize_and_log_total_are_stable_at_extreme_scales(evaluate):
    scales = [1.0, 1e-300, 5e-324, 5e307]
    inputs = [[scale, 3 * scale] for scale in scales]
    normalized = evaluate(
        vectors.normalize(x(), vectors.total(x())), inputs, "array<double>"
    )
    assert normalized == [pytest.approx([0.25, 0.75])] * len(scales)
    log_totals = evaluate(
        vectors.log_total(x(), vectors.total(x())), [*inputs, [0.0]], "array<double>"
    )
    assert log_totals == pytest.approx(
        [*(math.log(4) + math.log(scale) for scale in scales), -inf]
    )


def test_argmax_breaks_ties_by_lowest_index(evaluate):
    inputs = [[1.0, 3.0, 3.0], [-inf, -inf], None]
    assert evaluate(vectors.argmax(x()), inputs, "array<double>") == [1, 0, None]


def test_moment_terms_do_not_normalize_memberships(evaluate):
    value = lit(5.0)
    means = lit([8.0, 10.0, 5.0])
    memberships = [[1.0, 5.0, 10.0]]
    weighted_values = vectors.weighted_values(value, x())
    assert evaluate(weighted_values, memberships, "array<double>") == [[5, 25, 50]]
    squared_deviations = vectors.weighted_squared_deviations(value, x(), means)
    assert evaluate(squared_deviations, memberships, "array<double>") == [[9, 125, 0]]
    with pytest.raises(Exception, match="equally long"):
        evaluate(squared_deviations, [[1.0]], "array<double>")


def test_wall_clock_seconds_ignore_time_zone_and_are_floored(evaluate):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime.max,
    ]
    expected = [
        (ts - datetime(1970, 1, 1)) // timedelta(seconds=1) for ts in timestamps
    ]
    assert evaluate(wall_clock_seconds("x"), timestamps, "timestamp_ntz") == expected
