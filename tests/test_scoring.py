import math
from math import inf, nan

import numpy as np
import pytest

from subpop import Mixture, score, total_log_likelihood
from subpop.functions.models import curves, model_literal
from subpop.operators import anomalies, candidates, labels, scoring
from subpop.plans import model_choice, model_choice_sql, scores, scores_sql
from tests import brute_force
from tests.compare import assert_matches_sql

# The weights intentionally sum to 4: scoring must not normalize them.
MODEL = Mixture([8, 10, 5], [2, 3, 1], [1, 2, 1])


@pytest.fixture(params=["shared", "shared_in_arrays", "own", "own_in_arrays"])
def scores_of(request, column_of, monkeypatch):
    """Return a function that scores values, parametrized over every scoring code path."""
    if request.param.endswith("in_arrays"):
        monkeypatch.setattr(scoring, "MAX_UNROLLED_COMPONENTS", 1)
        monkeypatch.setattr(scoring, "UNROLLED_OWN_COMPONENTS", 1)

    def score_values(values, model=MODEL):
        df = column_of(values).coalesce(1)
        if request.param.startswith("shared"):
            return score(df, "x", model).collect()
        df = df.withColumns(model_literal(model)).select("x", curves().alias("curves"))
        return scoring.score_with_row_model(df, "x", "curves").drop("curves").collect()

    return score_values


def test_densities_and_responsibilities_match_known_values(scores_of):
    row_x5, row_x6, row_x7 = scores_of([5.0, 6.0, 7.0])
    cases = [
        (row_x5.densities, [0.0647587978329459, 0.0663180925284991, 0.398942280401433]),
        (row_x6.densities, [0.120985362259572, 0.109340049783996, 0.241970724519143]),
        (
            row_x5.responsibilities,
            [0.12218199153011, 0.12512395057908, 0.75269405789081],
        ),
        (
            row_x7.responsibilities,
            [0.449823202642221, 0.412211552703224, 0.137965244654555],
        ),
    ]
    for actual, expected in cases:
        assert actual == pytest.approx(expected, abs=1e-12)
    assert (row_x5.component, row_x7.component) == (2, 0)
    assert row_x5.confidence == max(row_x5.responsibilities)
    assert row_x5.density == pytest.approx(sum(row_x5.densities))
    assert row_x5.log_likelihood == pytest.approx(math.log(row_x5.density))


def test_log_likelihood_is_accurate_for_extreme_outliers(scores_of):
    values = [1e6, -1e100, 1e141, -1e141, 1e150, 1e153, 5e154]
    for value, row in zip(values, scores_of(values), strict=True):
        assert (row.density, row.responsibilities, row.component) == (0, [0, 1, 0], 1)
        z = (value - 10) / 3
        assert row.log_likelihood == pytest.approx(
            MODEL.log_peaks[1] - z / 2 * z, rel=1e-14
        )


def test_assigns_nearest_nonzero_weight_component_when_all_log_densities_overflow(
    scores_of,
):
    model = Mixture([0, 0, 0, 1e200], [0.1, 0.3, 0.2, 5], [1, 1e-9, 1, 0])
    for row in scores_of([1e200, -1.7e308], model):
        assert row[1:] == ([0] * 4, [0, 1, 0, 0], 0, -inf, 1, 1)


def test_find_least_likely_ranks_most_extreme_values_first(table):
    rows = [(7, row_id, x) for row_id, x in enumerate([1e141, 1e145, 1e150, 1e153])] * 2
    observations_df = table(rows, "series int, id int, x double")
    least_likely_df = anomalies.find_least_likely(
        observations_df, "x", MODEL, ["series"], "id", 3
    )
    ranked = sorted(least_likely_df.select("anomaly_rank", "x").collect())
    assert ranked == [(1, 1e153), (2, 1e150), (3, 1e145)]


def test_null_and_non_finite_values_get_null_scores(scores_of):
    assert [row[1:] for row in scores_of([None, nan, inf, -inf])] == [(None,) * 6] * 4


def test_assignment_breaks_ties_by_lowest_index_and_skips_zero_weight_components(
    scores_of,
):
    [row] = scores_of([5.0], Mixture([5, 4, 6, 4], [1] * 4, [0, 1, 1, 1]))
    assert (row.component, row.responsibilities) == (1, [0, 1 / 3, 1 / 3, 1 / 3])


@pytest.mark.parametrize("k", [1, scoring.MAX_UNROLLED_COMPONENTS, 300])
def test_total_log_likelihood_supports_any_component_count(column_of, k):
    params = np.linspace(0, 50, k), np.linspace(1, 3, k), np.linspace(2, 1, k)
    values = np.linspace(-20, 70, 31)
    n, total_ll = total_log_likelihood(column_of(values), "x", Mixture(*params)).first()
    assert (n, total_ll) == (
        31,
        pytest.approx(brute_force.log_likelihoods(values, params).sum()),
    )


def test_score_accepts_any_numeric_column_and_preserves_other_columns(table):
    scored_df = score(table([("a", 5)], "name string, size int"), "size", MODEL)
    assert scored_df.columns == ["name", "size", *scoring.SCORE_COLUMNS]
    assert scored_df.first().component == 2


def test_score_rejects_string_columns_and_column_name_collisions(table):
    with pytest.raises(TypeError, match="must be numeric"):
        score(table([("5",)], "x string"), "x", MODEL)
    with pytest.raises(ValueError, match="rename"):
        score(table([(5.0, 1)], "x double, Component int"), "x", MODEL)


def test_all_labels_are_evaluated_across_multiple_batches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(labels, "LABELS_PER_SCAN", 2)
    classified_df = scores.train_labelled_classifier(spark, awkward_dir)
    assert_matches_sql(classified_df, scores_sql.SUPERVISED_CLASSIFICATION, awkward_dir)


def test_all_presets_are_evaluated_across_multiple_batches(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(candidates, "CANDIDATES_PER_SCAN", 3)
    ranked_df = model_choice.rank_candidate_models(spark, awkward_dir)
    assert_matches_sql(ranked_df, model_choice_sql.RANKED_PRESETS, awkward_dir)
    best_df = model_choice.best_candidate_per_series(spark, awkward_dir)
    assert_matches_sql(best_df, model_choice_sql.BEST_PRESET_PER_SERIES, awkward_dir)
