"""Built-in analyses of a dataset folder.

Every public function in these modules takes a SparkSession and the folder containing the input tables (see
`tripmesh.sources.tables.Dataset`) and returns a DataFrame. Any output is written to a new folder under
`spark.checkpoint.dir`; use `tripmesh.plans` or the command line to choose the location.
"""
