"""Built-in jobs that run on a data directory, grouped into one subpackage per domain.

Each subpackage's `queries` module defines functions that take `(spark, data_dir)` and return a DataFrame; other
arguments are optional keywords. Jobs that write tables take `out_dir`, which defaults to a new directory
under `spark.checkpoint.dir`. The `.sql` files next to a module define the same results in plain SQL.
"""
