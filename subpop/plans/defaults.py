"""Default model and settings shared by the predefined jobs."""

from subpop.model import Mixture

# The four subpopulations that readings are expected to come from.
STANDARD_MODEL = Mixture(
    means=(100, 150, 200, 300),
    stds=(10, 25, 20, 40),
    weights=(0.1, 0.2, 0.4, 0.3),
)

DEFAULT_K = STANDARD_MODEL.k
