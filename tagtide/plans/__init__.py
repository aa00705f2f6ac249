"""Predefined queries over a directory of tables, each a function of ``(spark, folder)``.

A plan binds an analysis or job to its input tables and default parameters. Plans that write output
use a new directory under ``spark.checkpoint.dir``. Plans expressible in SQL have an adjacent
constant with a straightforward DuckDB reference query, and the tests compare the two results.
"""
