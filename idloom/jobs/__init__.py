"""Job entry points. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs never modify their input. Jobs that write take an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`, and jobs that modify the registry first copy it there.
`sql/` contains DuckDB SQL reference implementations of most jobs, which the tests compare against.
"""
