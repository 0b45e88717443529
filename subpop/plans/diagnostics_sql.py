"""Reference SQL for the :mod:`subpop.plans.diagnostics` jobs that do not require ``erf``."""

from subpop.plans.shared_sql import FINITE_READINGS, scored_by_standard_model

_SCORED_READINGS = scored_by_standard_model(FINITE_READINGS)

_SCORED_LABELLED_VALUES = scored_by_standard_model(
    "labelled_values WHERE isfinite(x) AND subpopulation IS NOT NULL"
)

_SCORED_BIN_CENTRES = scored_by_standard_model(
    f"(SELECT floor(x / 10) * 10 + 5 AS x, count(*) AS n_observed FROM {FINITE_READINGS} GROUP BY 1)"
)

COMPONENT_SUMMARY = f"""
SELECT series_id, component, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS share,
    avg(x) AS mean_x, min(x) AS min_x, max(x) AS max_x, avg(confidence) AS mean_confidence,
    count(*) FILTER (confidence < 0.8) AS n_uncertain
FROM {_SCORED_READINGS} GROUP BY series_id, component"""

HISTOGRAM = f"""
SELECT x - 5 AS bin_start, n_observed,
    sum(n_observed) OVER () * 10 * list_sum(densities) AS n_expected
FROM {_SCORED_BIN_CENTRES}"""

WEEKLY_DRIFT = f"""
WITH weeks AS (
    SELECT series_id, date_trunc('week', observed_at)::DATE AS week_start, count(*) AS n,
        avg(log_likelihood) AS mean_log_likelihood,
        [avg(shares[1]), avg(shares[2]), avg(shares[3]), avg(shares[4])] AS mix
    FROM {_SCORED_READINGS} WHERE series_id IS NOT NULL AND observed_at IS NOT NULL GROUP BY ALL)
SELECT series_id, week_start, n, mean_log_likelihood,
    list_sum([least(mix[j + 1], earlier[j + 1]) FOR j IN range(len(earlier))]) AS mix_overlap
FROM (SELECT *, lag(mix) OVER (PARTITION BY series_id ORDER BY week_start) AS earlier FROM weeks)"""

LEAST_LIKELY = f"""
SELECT series_id,
    row_number() OVER (PARTITION BY series_id ORDER BY log_likelihood, obs_id, x)::INT
        AS anomaly_rank,
    obs_id, x, log_likelihood
FROM (SELECT DISTINCT series_id, obs_id, x, log_likelihood FROM {_SCORED_READINGS})
WHERE series_id IS NOT NULL QUALIFY anomaly_rank <= 3"""

CONFUSION = f"""
SELECT subpopulation, component, count(*) AS n,
    count(*) / sum(count(*)) OVER (PARTITION BY subpopulation) AS share_of_label,
    count(*) / sum(count(*)) OVER (PARTITION BY component) AS share_of_component
FROM {_SCORED_LABELLED_VALUES} GROUP BY subpopulation, component"""

CALIBRATION = f"""
SELECT component, least(floor(confidence * 10), 9)::INT AS confidence_bin, count(*) AS n,
    avg(confidence) AS mean_confidence, avg((subpopulation = component)::INT) AS accuracy
FROM {_SCORED_LABELLED_VALUES} GROUP BY ALL"""
