"""The normal distribution as column expressions. Parameters may be columns or plain numbers."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import exp, expr

from subpop.functions.numbers import sql_double

# Spark has no error function. The midpoint rule with a correction for the integrand's pole
# (Al Azah and Chandler-Wilde, 2021) gives the normal tail to full precision from twelve terms.
_STEP = math.sqrt(0.5)
_NODES = [(index + 0.5) * _STEP for index in range(12)]
TAIL_TERMS = [
    (_STEP / math.pi * math.exp(-node * node / 2), node * node) for node in _NODES
]
TAIL_POLE = 2 * math.pi / _STEP


def weighted_density(
    x: Column, mean: Column | float, std: Column | float, weight: Column | float
) -> Column:
    """Return ``weight`` times the normal PDF at ``x``. This is a density, so it can exceed 1."""
    z = (x - mean) / std
    return exp(z * z * -0.5) * (weight / (std * math.sqrt(2 * math.pi)))


def normal_cdf(z: str) -> Column:
    """Return the standard normal CDF of column ``z``, accurate far into the lower tail."""
    series = " + ".join(
        f"{sql_double(a)} / ({z} * {z} + {sql_double(b)})" for a, b in TAIL_TERMS
    )
    pole = sql_double(TAIL_POLE)
    correction = f"if(abs({z}) < {pole}, 1 / (exp(abs({z}) * {pole}) + 1), 0)"
    tail = f"least(abs({z}), 1e300) * exp({z} * {z} / -2) * ({series}) + {correction}"
    return expr(f"abs(double({z} > 0) - ({tail}))")
