"""Jobs that load, refresh, correct and serve the data lake layers.

Every job takes `(spark, data_dir)`. Jobs that write tables also take `out`, the lake's root directory, which
defaults to a new directory under `spark.checkpoint.dir`.
"""
