"""Reference SQL for the jobs in :mod:`subpop.plans.scores`."""

from subpop.plans.shared_sql import FINITE_READINGS, scored, scored_by_standard_model

_SCORED_ROWS = scored_by_standard_model("observations")
_EXPLODED_BY_COMPONENT = f"(SELECT obs_id, x, densities, shares, unnest(range(4))::INT AS j FROM {_SCORED_ROWS})"

SCORED_OBSERVATIONS = f"""
SELECT obs_id, x, list_sum(densities) AS density, log_likelihood, component, confidence
FROM {_SCORED_ROWS}"""

COMPONENT_DENSITIES = f"""
SELECT obs_id, x, j AS component, densities[j + 1] AS density FROM {_EXPLODED_BY_COMPONENT}"""

RESPONSIBILITIES = f"""
SELECT obs_id, x, j AS component, shares[j + 1] AS responsibility FROM {_EXPLODED_BY_COMPONENT}"""

TOTAL_LOG_LIKELIHOOD = f"""
SELECT count(*) AS n, coalesce(sum(log_likelihood), 0) AS log_likelihood
FROM {scored_by_standard_model(FINITE_READINGS)}"""

DENSITY_WITHIN_EVENT_TYPE = """
SELECT event_id, event_type, value, CASE WHEN min(v) OVER own < max(v) OVER own THEN
    count(v) OVER own / count(v) OVER () / stddev_pop(v) OVER own / sqrt(2 * pi())
        * exp(-((v - avg(v) OVER own) ^ 2) / 2 / var_pop(v) OVER own) END AS density
FROM (SELECT *, CASE WHEN isfinite(value) THEN value END AS v FROM events)
WINDOW own AS (PARTITION BY event_type)"""

SUPERVISED_CLASSIFICATION = f"""
WITH learned AS (
    SELECT subpopulation, avg(x) AS mean, stddev_pop(x) AS std, count(*) AS n
    FROM labelled_values WHERE isfinite(x) AND subpopulation IS NOT NULL
    GROUP BY subpopulation HAVING min(x) < max(x)),
readings AS (
    SELECT obs_id, x,
        (SELECT list(subpopulation ORDER BY subpopulation) FROM learned) AS labels,
        (SELECT list(mean ORDER BY subpopulation) FROM learned) AS means,
        (SELECT list(std ORDER BY subpopulation) FROM learned) AS stds,
        (SELECT list(n ORDER BY subpopulation) FROM learned) AS weights
    FROM observations)
SELECT obs_id, x, labels[component + 1] AS subpopulation, confidence FROM {scored("readings")}"""
