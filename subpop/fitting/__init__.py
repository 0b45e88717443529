"""Fit mixtures by expectation-maximization (EM), to a single column or per group of a table."""
