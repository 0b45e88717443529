"""Edge-case distributions that are hard to approximate with a summary."""

import numpy as np

from tests.made_up_tables import generate_values

_rng = np.random.default_rng(7)

EDGE_CASE_COLUMNS = {
    "ordinary": generate_values(6000),
    "spikes": np.r_[generate_values(6000), 2000.0, 2150.0, -60.0],
    "one_wild_value": np.r_[generate_values(6000), 1e9],
    "a_third_equal": np.r_[generate_values(4000), [171.25] * 2000],
    "few_distinct": generate_values(6000).round(-1),
    "tiny": generate_values(6000) * 1e-100,
    "huge": generate_values(6000) * -1e100,
    "large_offset": generate_values(6000) + 1e7,
    "needle_in_haystack": np.r_[_rng.normal(0, 100, 4000), _rng.normal(30, 0.01, 2000)],
    "distant_clusters": np.r_[
        tuple(_rng.normal(m, 1, 1500) for m in (0, 5, 1e5, 1e5 + 4))
    ],
    "thin_bridge": np.r_[[0.0] * 2900, [1.0] * 2900, _rng.uniform(0, 1, 200)],
    "heavy_tails": _rng.standard_cauchy(6000),
    "many_magnitudes": _rng.lognormal(0, 4, 6000),
}
