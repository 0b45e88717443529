"""Reference SQL for the deterministic jobs in :mod:`subpop.plans.fits`."""

from subpop.plans.shared_sql import (
    FIT_SUMMARY_COLUMNS,
    STANDARD_MODEL_ARRAYS,
    spread_start_arrays,
    build_fit_cte,
)

_ALL_READINGS = "SELECT 0 AS g, x, 1 AS c FROM observations"

_STANDARD_MODEL_FIT_CTE = build_fit_cte(
    _ALL_READINGS,
    f"SELECT *, 0.1e0 AS threshold, {STANDARD_MODEL_ARRAYS} FROM profile",
    1000,
)

_SPREAD_START_FIT_CTE = build_fit_cte(
    _ALL_READINGS,
    f"SELECT *, 0.1e0 AS threshold, {spread_start_arrays(4)} FROM profile",
    1000,
)

_UNIT_PRICE_FIT_CTE = build_fit_cte(
    """SELECT 0 AS g, l_extendedprice / l_quantity AS x, l_quantity AS c
    FROM lineitem WHERE isfinite(l_quantity) AND l_quantity > 0""",
    f"SELECT *, 0.1e0 AS threshold, {spread_start_arrays(3)} FROM profile",
    20,
)

FIT_FROM_STANDARD_MODEL = (
    f"{_STANDARD_MODEL_FIT_CTE} SELECT {FIT_SUMMARY_COLUMNS} FROM fits"
)

FIT_TRACE = f"""{_STANDARD_MODEL_FIT_CTE}
SELECT iterations AS iteration, component, mean, std, weight, log_likelihood, converged
FROM trace"""

RESUMED_FIT = f"""{_SPREAD_START_FIT_CTE}
SELECT {FIT_SUMMARY_COLUMNS}, least(iterations, 3) AS resumed_from FROM fits"""

UNIT_PRICE_TIERS = f"""{_UNIT_PRICE_FIT_CTE}
SELECT component, mean, std, weight, n AS total_quantity, iterations, converged, log_likelihood
FROM fits"""
