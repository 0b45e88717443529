"""Reference SQL for the candidate model comparisons in :mod:`subpop.plans.model_choice`."""

from subpop.plans.shared_sql import MODEL_STATUS, FINITE_READINGS, scored

_SCORED_BY_PRESET = scored(f"""(
    SELECT series_id, x, unnest((
        SELECT list({{
            candidate_id: candidate_id, means: means, stds: stds,
            weights: [w / list_sum(weights) FOR w IN weights]}})
        FROM candidate_models WHERE {MODEL_STATUS} = 'valid'), max_depth := 2)
    FROM {FINITE_READINGS})""")

RANKED_PRESETS = f"""
WITH totals AS (
    SELECT candidate_id, len(means)::INT AS k, count(*) AS n, sum(log_likelihood) AS total,
        (3 * k - 1) * ln(count(*)) - 2 * sum(log_likelihood) AS bic
    FROM {_SCORED_BY_PRESET} GROUP BY candidate_id, k)
SELECT candidate_id, k, n, total AS log_likelihood, bic,
    (SELECT 1 + count(*) FROM totals WHERE own.bic - bic > 1e-9 * abs(own.bic))::INT AS bic_rank
FROM totals AS own"""

BEST_PRESET_PER_SERIES = f"""
WITH totals AS (
    SELECT series_id, candidate_id, count(*) AS n, sum(log_likelihood) AS log_likelihood,
        max(sum(log_likelihood)) OVER (PARTITION BY series_id) AS top
    FROM {_SCORED_BY_PRESET} WHERE series_id IS NOT NULL GROUP BY series_id, candidate_id)
SELECT series_id, n, min(candidate_id) AS candidate_id,
    arg_min(log_likelihood, candidate_id) AS log_likelihood
FROM totals WHERE top - log_likelihood <= 1e-9 * abs(top) GROUP BY series_id, n"""
