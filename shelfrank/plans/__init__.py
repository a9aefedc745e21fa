"""Batch jobs.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
output also take `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Jobs that load a saved model take `model_dir`, which defaults to the input directory.

Constants ending in `_SQL` are DuckDB reference queries. The tests compare job output against them.
"""
