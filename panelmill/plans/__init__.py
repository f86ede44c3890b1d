"""Jobs that process the landed tables. Most take a SparkSession and an input directory and return a DataFrame.

Jobs that write output take an ``output_dir``, which defaults to a directory under ``spark.checkpoint.dir``.
Each module has a ``*_sql`` counterpart with equivalent DuckDB queries for independent validation.
"""
