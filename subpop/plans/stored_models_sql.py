"""Reference SQL for the jobs in :mod:`subpop.plans.stored_models`."""

from subpop.plans.shared_sql import (
    MODEL_STATUS,
    FINITE_READINGS,
    VALID_VERSIONS,
    scored,
)


def _format_number_sql(expr: str) -> str:
    """Format a number as the report does, assuming at most three decimals and fifteen digits."""
    return rf"""if(abs({expr}) < 1e7, {expr}::VARCHAR,
        regexp_replace(printf('%.14E', {expr}), '(\d)0*E\+0*', '\1E'))"""


def _component_rank_sql(version_rank: int) -> str:
    """Rank each reading's component by ascending mean, in the given version (1 is the latest)."""
    return f"""(
    SELECT row_no, series_id, len([
        j FOR j IN range(len(means))
        IF (means[j + 1], j) < (means[component + 1], component)])::INT AS component
    FROM {scored(f"numbered JOIN {VALID_VERSIONS} USING (series_id) WHERE age = {version_rank}")})"""


MODEL_CHECKS = f"""
SELECT model_id, series_id, {MODEL_STATUS} AS status,
    CASE WHEN status = 'valid' THEN len(means)::INT END AS k,
    CASE WHEN status = 'valid' THEN list_sum(weights) END AS weight_sum
FROM series_models"""

REPORT_LINES = rf"""
SELECT *, printf(E'subpopulation %d:\t(mean: %s\tstand dev: %s\tweight: %s)',
    component, {_format_number_sql("mean")}, {_format_number_sql("std")}, {_format_number_sql("weight")}) AS line
FROM (
    SELECT model_id, unnest(range(len(means)))::INT AS component,
        floor(unnest(means) * 1000) / 1000 + 0 AS mean, floor(unnest(stds) * 1000) / 1000 AS std,
        floor(unnest(weights) * 1000) / 1000 + 0 AS weight
    FROM {VALID_VERSIONS})"""

_WITH_AS_OF_MODEL = f"""(
    SELECT obs_id, x, model_id, means, stds, weights
    FROM observations AS reading ASOF LEFT JOIN (
        SELECT * FROM {VALID_VERSIONS}
        QUALIFY model_id = max(model_id) OVER (PARTITION BY series_id, valid_from)) AS stored
    ON reading.series_id = stored.series_id AND observed_at >= valid_from)"""

SCORED_WITH_AS_OF_MODEL = f"""
SELECT obs_id, x, model_id, component, log_likelihood FROM {scored(_WITH_AS_OF_MODEL)}"""

COMPONENT_TRANSITIONS = f"""
WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, series_id, x FROM {FINITE_READINGS})
SELECT series_id, before.component AS old_component, after.component AS new_component,
    count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY series_id) AS share
FROM {_component_rank_sql(2)} AS before JOIN {_component_rank_sql(1)} AS after USING (row_no, series_id)
GROUP BY series_id, old_component, new_component"""
