"""Reference SQL for the jobs in :mod:`subpop.plans.group_fits`."""

from subpop.plans.shared_sql import (
    FIT_SUMMARY_COLUMNS,
    PARSED_LINES,
    spread_start_arrays,
    build_fit_cte,
)


def _fit_per_group_sql(key: str, values_sql: str, k: int, max_iterations: int) -> str:
    initial_models_sql = f"SELECT *, 0.1e0 AS threshold, {spread_start_arrays(k)} FROM profile WHERE different >= {k}"
    fit_cte = build_fit_cte(
        f"SELECT *, 1 AS c FROM ({values_sql})", initial_models_sql, max_iterations
    )
    return f"{fit_cte} SELECT g AS {key}, {FIT_SUMMARY_COLUMNS} FROM fits"


SERIES_READINESS = """
SELECT *, CASE
    WHEN k < 1 THEN 'bad_k'
    WHEN NOT (isfinite(threshold) AND threshold > 0) THEN 'bad_threshold'
    WHEN n = 0 THEN 'no_values'
    WHEN n_distinct = 1 THEN 'constant'
    WHEN n_distinct < k THEN 'too_few_values'
    ELSE 'ready' END AS status
FROM (
    SELECT series_id, coalesce(k, 4) AS k, coalesce(threshold, 0.1) AS threshold,
        count(*) FILTER (isfinite(x)) AS n,
        count(obs_id) - count(*) FILTER (isfinite(x)) AS n_unusable,
        count(DISTINCT x) FILTER (isfinite(x)) AS n_distinct
    FROM observations FULL JOIN fit_settings USING (series_id)
    WHERE series_id IS NOT NULL
    GROUP BY ALL)"""

FILE_CHECKS = f"""
SELECT file_id, count(*) AS n_lines, count(*) FILTER (isfinite(x)) AS n_numbers,
    count(*) FILTER (NOT isfinite(x)) AS n_non_finite, count(*) FILTER (blank) AS n_blank,
    count(*) FILTER (x IS NULL AND NOT blank) AS n_malformed,
    min(line_no) FILTER (isfinite(x) IS NOT TRUE) AS first_bad_line, count(x) = count(*) AS readable
FROM {PARSED_LINES} GROUP BY file_id"""

FIT_PER_DAY = _fit_per_group_sql(
    "observed_day", "SELECT observed_at::DATE AS g, x FROM observations", 4, 50
)

FIT_PER_COLUMN = _fit_per_group_sql(
    "column_name",
    """SELECT g, x FROM lineitem
    UNPIVOT (x FOR g IN (l_quantity, l_extendedprice, l_discount, l_tax))""",
    3,
    20,
)

FIT_PER_POSITION = _fit_per_group_sql(
    "pos",
    """SELECT unnest(range(len(embedding)))::INT AS g, unnest(embedding)::DOUBLE AS x
    FROM embeddings""",
    2,
    20,
)

_LOG_AMOUNTS = (
    "SELECT event_type AS g, ln(CASE WHEN value > 0 THEN value END) AS x FROM events"
)

LOG_SCALE_TIERS = f"""
SELECT *, exp(mean) AS median_value FROM ({_fit_per_group_sql("event_type", _LOG_AMOUNTS, 2, 30)})"""
