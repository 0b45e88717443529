"""Reference SQL for the jobs in :mod:`subpop.plans.steps`."""

from subpop.plans.shared_sql import (
    FINITE_READINGS,
    STANDARD_MODEL_ARRAYS,
    is_non_negative_array_sql,
    scored_by_standard_model,
    build_fit_cte,
)

_MEMBERSHIPS = f"""(
    SELECT membership_id, x, unnest(range(4))::INT AS component, unnest(gammas) AS gamma
    FROM membership_vectors
    WHERE isfinite(x) AND len(gammas) = 4 AND {is_non_negative_array_sql("gammas")})"""

COLUMN_PROFILE = """
SELECT count(*) AS n_rows, count(*) - count(x) AS n_null, count(x) - count(v) AS n_non_finite,
    count(v) AS n, avg(v) AS mean, stddev_pop(v) AS std, min(v) AS min_x, max(v) AS max_x
FROM (SELECT x, CASE WHEN isfinite(x) THEN x END AS v FROM observations)"""

NORMALIZED_DENSITIES = f"""
SELECT vector_id, x, unnest(range(len(densities)))::INT AS component,
    list_sum(densities) AS total, unnest(densities) / list_sum(densities) AS responsibility
FROM density_vectors
WHERE {is_non_negative_array_sql("densities")} AND list_max(densities) > 0"""

LOG_LIKELIHOOD_FROM_DENSITIES = f"""
SELECT series_id, count(total) AS n, count(*) - count(total) AS n_rejected,
    count(*) FILTER (total = 0) AS n_zero,
    if(n_zero > 0, '-Infinity'::DOUBLE, coalesce(sum(ln(nullif(total, 0))), 0)) AS log_likelihood
FROM (
    SELECT series_id,
        CASE WHEN {is_non_negative_array_sql("densities")} THEN list_sum(densities) END AS total
    FROM density_vectors)
GROUP BY series_id"""

MOMENT_TERMS = f"""
SELECT membership_id, component, gamma * x AS weighted_value,
    gamma * (x - means[component + 1]) ^ 2 AS weighted_sq_dev
FROM (SELECT *, {STANDARD_MODEL_ARRAYS} FROM {_MEMBERSHIPS})"""

ELEMENTWISE_SUM = """
WITH used AS (
    SELECT embedding FROM embeddings
    WHERE len(embedding) = 64 AND len([v FOR v IN embedding IF isfinite(v)]) = 64)
SELECT pos::INT AS pos, coalesce(sum(element::DOUBLE), 0) AS total, count(element) AS n,
    (SELECT count(*) FROM embeddings) - count(element) AS n_rejected
FROM range(64) AS positions(pos)
LEFT JOIN (SELECT unnest(range(64)) AS pos, unnest(embedding) AS element FROM used) USING (pos)
GROUP BY pos"""

MAXIMIZATION_STEP = f"""
SELECT component::INT AS component, coalesce(sum(gamma), 0) AS soft_count, max(centre) AS mean,
    sqrt(sum(gamma * (x - centre) ^ 2) / sum(gamma)) AS std, avg(gamma) AS weight, count(x) AS n
FROM range(4) AS positions(component)
LEFT JOIN (
    SELECT *, sum(gamma * x) OVER own / nullif(sum(gamma) OVER own, 0) AS centre
    FROM {_MEMBERSHIPS} WINDOW own AS (PARTITION BY component)) USING (component)
GROUP BY component"""

_INITIAL_MODEL = """
SELECT *, 0e0 AS threshold, [90e0, 160, 210, 320] AS means, [s, s, s, s] AS stds,
    [0.25e0, 0.25, 0.25, 0.25] AS weights
FROM profile"""

ONE_ITERATION = f"""{build_fit_cte("SELECT 0 AS g, x, 1 AS c FROM observations", _INITIAL_MODEL, 1)}
SELECT component, mean, std, weight,
    (SELECT max(log_likelihood) FROM trace WHERE iterations = 0) AS log_likelihood_before,
    log_likelihood AS log_likelihood_after
FROM fits"""

TRAILING_WEEK_MODELS = f"""
WITH shared AS (
    SELECT observed_at::DATE AS day, x, unnest(range(4))::INT AS component, unnest(shares) AS g
    FROM {scored_by_standard_model(FINITE_READINGS)}),
windows AS (
    SELECT *, CASE WHEN sum(g) OVER own >= 2 THEN sum(g * x) OVER own / sum(g) OVER own END AS mean
    FROM shared JOIN (SELECT DISTINCT day AS last_day FROM shared) ON last_day - day BETWEEN 0 AND 6
    WINDOW own AS (PARTITION BY last_day, component))
SELECT last_day, component, mean, sqrt(sum(g * (x - mean) ^ 2) / sum(g)) AS std,
    avg(g) AS weight, count(*) AS n
FROM windows GROUP BY last_day, component, mean"""
