"""Predefined analytical queries over a directory of the standard tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame. Output files are written to a new
directory under ``spark.checkpoint.dir``; call the job in ``txnrisk.plans`` to set the output path.
The ``*_sql`` modules contain equivalent DuckDB SQL, used as reference implementations in the tests.
"""
