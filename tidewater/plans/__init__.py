"""Ready-made analyses.  Each takes ``(spark, base_dir)``, reads the tables it
needs from ``base_dir`` and returns the result frame without collecting it.

Where a result can be stated in SQL, the module holds that statement as a
constant (DuckDB dialect, tables as views under their names) beside the
analysis; the tests compare the two.
"""
