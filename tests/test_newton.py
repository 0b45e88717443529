import numpy as np
import pytest

from subpop import Mixture
from subpop.fitting.kernel import Parameters, WeightedPoints, e_step
from subpop.fitting.newton import accelerate_with_newton
from subpop.fitting.summary import compress_points
from tests.brute_force import STANDARD_PARAMS
from tests.made_up_tables import generate_values

INITIAL_PARAMS = Parameters.of(Mixture(*STANDARD_PARAMS))


def make_points(*columns):
    return WeightedPoints.of_values(
        np.concatenate(columns), np.array([len(column) for column in columns])
    )


def test_compress_points_preserves_moments_per_fit_with_fewer_points():
    columns = [
        generate_values(5000),
        np.array([3.0]),
        np.full(200, -7.5),
        generate_values(97) + 1000,
    ]
    compressed = compress_points(make_points(*columns))
    assert compressed.fits.sizes[0] < 5000 / 15
    for power in range(4):
        expected = [(column**power).sum() for column in columns]
        assert compressed.fits.sum(
            compressed.counts * compressed.values**power
        ) == pytest.approx(expected)


@pytest.mark.parametrize("shift", [0.0, 40.0])
def test_newton_preserves_likelihood_gain_with_accurate_or_shifted_compressed_points(
    shift,
):
    values = generate_values(5000)
    points = make_points(values)
    compressed = compress_points(make_points(values + shift))
    models = [
        INITIAL_PARAMS,
        *(
            accelerate_with_newton(points, surrogate, INITIAL_PARAMS, np.zeros(1))
            for surrogate in (compressed, points)
        ),
    ]
    initial_ll, compressed_ll, full_ll = (
        e_step(points, model).log_likelihood.item() for model in models
    )
    assert compressed_ll > initial_ll
    assert compressed_ll - initial_ll == pytest.approx(full_ll - initial_ll, rel=0.001)
