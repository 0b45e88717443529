"""Predefined jobs over a data directory, each a function of ``(spark, data_dir)``.

A job selects the tables and settings and delegates to the operators. Jobs that write results also
take an ``output`` directory, which defaults to a new directory under ``spark.checkpoint.dir``.
The ``*_sql`` modules provide plain SQL reference implementations used to validate the jobs.
"""
