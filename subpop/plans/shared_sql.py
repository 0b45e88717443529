"""SQL fragments shared by several jobs, in the DuckDB dialect.

The queries favor readability over scalability: they are the reference implementations for tests.
"""

from subpop.plans.defaults import STANDARD_MODEL

FINITE_READINGS = "(SELECT * FROM observations WHERE isfinite(x))"

STANDARD_MODEL_ARRAYS = ", ".join(
    f"{list(getattr(STANDARD_MODEL, name))}::DOUBLE[] AS {name}"
    for name in ("means", "stds", "weights")
)

MODEL_STATUS = """CASE
    WHEN means IS NULL OR stds IS NULL OR weights IS NULL THEN 'missing'
    WHEN len(means) <> len(stds) OR len(means) <> len(weights) THEN 'unequal_lengths'
    WHEN len(means) = 0 THEN 'empty'
    WHEN len([v FOR v IN means || stds || weights IF isfinite(v)]) < 3 * len(means)
        THEN 'not_finite'
    WHEN list_min(stds) <= 0 THEN 'bad_std'
    WHEN list_min(weights) < 0 OR list_max(weights) = 0 THEN 'bad_weight'
    ELSE 'valid' END"""

VALID_VERSIONS = f"""(
    SELECT *,
        row_number() OVER (PARTITION BY series_id ORDER BY valid_from DESC, model_id DESC) AS age
    FROM series_models WHERE {MODEL_STATUS} = 'valid')"""

PARSED_LINES = r"""(
    SELECT file_id, line_no, text = '' AS blank, CASE
        WHEN regexp_full_match(text, '[+-]?(NaN|Infinity)') THEN 'NaN'::DOUBLE
        WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?')
            THEN coalesce(try_cast(rtrim(text, 'dDfF') AS DOUBLE), 'Infinity')
        WHEN hex.whole || hex.fraction <> ''
            THEN (hex.sign || '1')::DOUBLE * ('0x' || hex.whole || hex.fraction)::UBIGINT
                * pow(2, hex.exponent::INT - 4 * len(hex.fraction))
        END AS x
    FROM (
        SELECT *, regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text,
            regexp_extract(
                text, '^([+-]?)0[xX]([[:xdigit:]]*)\.?([[:xdigit:]]*)[pP]([+-]?\d+)[dDfF]?$',
                ['sign', 'whole', 'fraction', 'exponent']) AS hex
        FROM value_lines))"""


def is_non_negative_array_sql(column: str) -> str:
    valid_elements = f"[v FOR v IN {column} IF isfinite(v) AND v >= 0]"
    return (
        f"coalesce(len({column}) > 0 AND len({valid_elements}) = len({column}), false)"
    )


def scored(source_sql: str) -> str:
    """Add all score columns to a relation with ``x``, ``means``, ``stds`` and ``weights``."""
    return f"""(
    SELECT *,
        [exp(term) FOR term IN terms] AS densities,
        [exp(term - best) / total FOR term IN terms] AS shares,
        best + ln(total) AS log_likelihood,
        (list_position(terms, best) - 1)::INT AS component,
        1 / total AS confidence
    FROM (
        SELECT *, list_sum([exp(term - best) FOR term IN terms]) AS total
        FROM (
            SELECT *, list_max(terms) AS best
            FROM (
                SELECT *, CASE WHEN isfinite(x) THEN [
                    coalesce(ln(nullif(weights[j], 0) / stds[j] / sqrt(2 * pi())), '-Infinity')
                        - pow((x - means[j]) / stds[j], 2) / 2
                    FOR j IN range(1, len(means) + 1)] END AS terms
                FROM {source_sql}))))"""


def scored_by_standard_model(source_sql: str) -> str:
    return scored(f"(SELECT *, {STANDARD_MODEL_ARRAYS} FROM {source_sql})")


def spread_start_arrays(k: int | str) -> str:
    """Build initial parameter arrays with evenly spaced means, from columns ``m`` and ``s``."""
    return f"""
        [m + s * (2 * j + 1 - {k}) / greatest({k} - 1, 1) FOR j IN range({k})] AS means,
        [s / {k} FOR j IN range({k})] AS stds,
        [1 / {k} FOR j IN range({k})] AS weights"""


def build_fit_cte(values_sql: str, initial_models_sql: str, max_iterations: int) -> str:
    """Build a ``WITH`` clause defining ``trace`` (all EM iterations) and ``fits`` (the last one).

    ``values_sql`` selects a group key ``g``, a value ``x`` and its count ``c``.
    ``initial_models_sql`` adds ``means``, ``stds``, ``weights`` and ``threshold`` to ``profile``.
    """
    return f"""
WITH RECURSIVE
counted AS (SELECT g, x, sum(c)::DOUBLE AS c FROM ({values_sql}) WHERE isfinite(x) GROUP BY ALL),
profile AS (
    SELECT g, sum(c) AS n, count(*) AS different, m, sqrt(sum(c * (x - m) ^ 2) / sum(c)) AS s
    FROM counted JOIN (SELECT g, sum(c * x) / sum(c) AS m FROM counted GROUP BY g) USING (g)
    GROUP BY g, m),
steps AS (
    SELECT g, n, s, threshold, -1 AS iterations, unnest(range(len(means)))::INT AS component,
        0e0 AS mean, 0e0 AS std, 0e0 AS weight, NULL::DOUBLE AS log_likelihood, false AS converged,
        unnest(means) AS next_mean, unnest(stds) AS next_std, unnest(weights) AS next_weight
    FROM ({initial_models_sql})
    UNION ALL
    SELECT g, n, s, threshold, iterations + 1, component, next_mean, next_std, next_weight,
        sum(c * row_log), coalesce(abs(sum(c * row_log) - log_likelihood) <= threshold, false),
        if(sum(share) < 1e-9, next_mean, max(centre)),
        if(sum(share) < 1e-9, next_std,
            greatest(sqrt(sum(share * (x - centre) ^ 2) / sum(share)), s / 1e6)),
        if(sum(share) < 1e-9, 0, sum(share) / n)
    FROM (
        SELECT *, sum(share * x) OVER own / nullif(sum(share) OVER own, 0) AS centre
        FROM (
            SELECT *, best + ln(sum(exp(term - best)) OVER value) AS row_log,
                c * exp(term - best) / sum(exp(term - best)) OVER value AS share
            FROM (
                SELECT *,
                    coalesce(ln(nullif(next_weight, 0) / next_std / sqrt(2 * pi())), '-Infinity')
                        - ((x - next_mean) / next_std) ^ 2 / 2 AS term,
                    max(term) OVER (PARTITION BY g, x) AS best
                FROM steps JOIN counted USING (g)
                WHERE NOT converged AND iterations < {max_iterations})
            WINDOW value AS (PARTITION BY g, x))
        WINDOW own AS (PARTITION BY g, component))
    GROUP BY g, n, s, threshold, iterations, component, next_mean, next_std, next_weight,
        log_likelihood),
trace AS (SELECT * FROM steps WHERE iterations >= 0),
fits AS (SELECT * FROM trace WHERE converged OR iterations = {max_iterations})"""


FIT_SUMMARY_COLUMNS = "component, mean, std, weight, n::BIGINT AS n, iterations, converged, log_likelihood"
