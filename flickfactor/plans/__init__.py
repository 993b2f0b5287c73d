"""Whole jobs. Each public job takes (spark, data_dir) and returns a DataFrame.

`data_dir` is the folder holding one Parquet file per input table. Jobs that
write tables put them under the session's shared checkpoint folder
(`spark.checkpoint.dir`), see `flickfactor.plans.workspace`.
"""
