"""Reference SQL for the output of :mod:`subpop.plans.streams` once all rows are processed."""

from subpop.plans.shared_sql import (
    FINITE_READINGS,
    VALID_VERSIONS,
    scored,
    scored_by_standard_model,
)

_SCORED_READINGS = scored_by_standard_model(FINITE_READINGS)

_WITH_LATEST_MODEL = f"""
    (SELECT DISTINCT obs_id, series_id, x FROM {FINITE_READINGS})
    LEFT JOIN (SELECT * FROM {VALID_VERSIONS} WHERE age = 1) USING (series_id)"""

SCORED_WITH_LATEST_MODEL = f"""
SELECT obs_id, series_id, x, model_id, component, confidence FROM {scored(_WITH_LATEST_MODEL)}"""

HOURLY_COMPONENTS = f"""
SELECT date_trunc('hour', observed_at) AS hour_start, component, count(*) AS n, avg(x) AS mean_x
FROM {_SCORED_READINGS} WHERE observed_at IS NOT NULL GROUP BY ALL"""

DRIFT_ALERTS = f"""
SELECT window_start, count(*) AS n, avg(log_likelihood) AS mean_log_likelihood,
    n >= 20 AND mean_log_likelihood < -6.2 AS alert
FROM (
    SELECT date_trunc('hour', observed_at) - to_hours(unnest(range(6))) AS window_start,
        log_likelihood
    FROM {_SCORED_READINGS} WHERE observed_at IS NOT NULL)
GROUP BY window_start"""

ANOMALY_BURSTS = f"""
WITH unlikely AS (
    SELECT series_id, obs_id, observed_at, log_likelihood,
        observed_at - lag(observed_at) OVER (PARTITION BY series_id ORDER BY observed_at) AS gap
    FROM {_SCORED_READINGS}
    WHERE log_likelihood < -10 AND series_id IS NOT NULL AND observed_at IS NOT NULL),
chained AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTES)
        OVER (PARTITION BY series_id ORDER BY observed_at) AS chain
    FROM unlikely)
SELECT series_id, min(observed_at) AS first_at, max(observed_at) AS last_at,
    count(DISTINCT obs_id) AS n_readings, min(log_likelihood) AS min_log_likelihood
FROM chained GROUP BY series_id, chain HAVING n_readings >= 3"""

ADAPTED_MODELS = f"""
WITH shared AS (
    SELECT series_id, x, unnest(range(4))::INT AS component, unnest(shares) AS g,
        unnest(means) AS u, unnest(stds) AS d, 16 * unnest(weights) AS p
    FROM {_SCORED_READINGS} WHERE series_id IS NOT NULL),
centres AS (
    SELECT series_id, component, p + sum(g) AS mass, (p * u + sum(g * x)) / mass AS mean
    FROM shared GROUP BY series_id, component, p, u)
SELECT series_id, component, mean,
    sqrt((p * (d ^ 2 + (u - mean) ^ 2) + sum(g * (x - mean) ^ 2)) / mass) AS std,
    mass / (count(*) + 16) AS weight, count(*) AS n
FROM shared JOIN centres USING (series_id, component)
GROUP BY series_id, component, mean, mass, p, u, d"""
