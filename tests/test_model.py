from math import inf, nan

import pytest

from subpop import FitOptions, Mixture, load_model, model_table
from subpop.sources.models import model_from_table
from tests import brute_force


@pytest.mark.parametrize(
    ("lists", "complaint"),
    [
        (([1, 2], [1], [1, 1]), "equally long"),
        (([], [], []), "at least one"),
        (([nan], [1], [1]), "finite"),
        (([1], [inf], [1]), "finite"),
        (([1], [1], [None]), "finite"),
        (([1], [0], [1]), "positive"),
        (([1, 2], [1, 1], [-1, 2]), "non-negative"),
        (([1, 2], [1, 1], [0, 0]), "not all 0"),
    ],
)
def test_mixture_rejects_invalid_parameters(lists, complaint):
    with pytest.raises(ValueError, match=complaint):
        Mixture(*lists)


@pytest.mark.parametrize(
    "options",
    [
        {"threshold": -1},
        {"threshold": nan},
        {"max_iterations": 0},
        {"min_std_ratio": 0},
    ],
)
def test_fit_options_reject_invalid_values(options):
    with pytest.raises(ValueError, match=next(iter(options))):
        FitOptions(**options)


@pytest.mark.parametrize("probability", [0.001, 0.5, 0.999])
def test_quantile_inverts_cdf_with_unnormalized_weights(probability):
    params = [8, 10, 5], [2, 3, 1], [1, 2, 0]
    value = Mixture(*params).quantile(probability)
    assert brute_force.cdf(value, params) == pytest.approx(probability, rel=1e-12)


def test_model_round_trips_through_parquet(spark, tmp_path):
    model = Mixture([0.1 + 0.2, -1e300], [1e-300, 2], [0, 7])
    model_table(spark, model).repartition(2).write.parquet(str(tmp_path / "model"))
    assert load_model(spark, str(tmp_path / "model")) == model


def test_model_from_table_rejects_duplicate_components(spark):
    components_df = model_table(spark, Mixture(*brute_force.STANDARD_PARAMS))
    with pytest.raises(ValueError, match="exactly once"):
        model_from_table(components_df.union(components_df))
