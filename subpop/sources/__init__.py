"""Readers and writers for input tables, text files, stored models and incremental tables."""
