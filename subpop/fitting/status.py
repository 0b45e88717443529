"""Status codes for the actual or expected outcome of a group's fit."""

FITTED = "fitted"
READY = "ready"
BAD_K = "bad_k"
BAD_THRESHOLD = "bad_threshold"
NO_VALUES = "no_values"
CONSTANT = "constant"
TOO_FEW_VALUES = "too_few_values"
NOT_FINITE = "not_finite"

# Internal status of a fit waiting for a finer summary of its group. Never appears in results.
PAUSED = "paused"
