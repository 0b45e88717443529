"""Find the normal subpopulations hidden in a numeric column, on Apache Spark."""

import sys

from pyspark import cloudpickle

from subpop.fitting.column import ValueColumn, fit
from subpop.fitting.groups import GroupedValues, fit_groups
from subpop.model import Fit, FitError, FitOptions, Mixture
from subpop.operators.scoring import score, total_log_likelihood
from subpop.sources.models import fit_table, load_model, model_table

__all__ = [
    "Fit",
    "FitError",
    "FitOptions",
    "GroupedValues",
    "Mixture",
    "ValueColumn",
    "fit",
    "fit_groups",
    "fit_table",
    "load_model",
    "model_table",
    "score",
    "total_log_likelihood",
]

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
