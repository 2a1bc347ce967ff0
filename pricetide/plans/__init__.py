"""Entry points that expose every job and report as a function of ``(spark, data_dir)``.

``data_dir`` contains the input tables listed in ``pricetide.sources.inputs``. Plans that write tables
use a temporary warehouse in the shared directory; to persist the tables, call the underlying job.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used as a reference in tests.
"""
