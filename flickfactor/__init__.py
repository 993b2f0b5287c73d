"""flickfactor: collaborative-filtering data jobs on Spark DataFrames.

The package profiles rating logs, turns comment logs into labelled implicit
feedback, encodes ids and splits data reproducibly, scores and trains
latent-factor models, and recommends unseen items, all as Spark plans that
partition and shuffle the work instead of running it on one machine.

Layout:
  sources/    explicit-schema readers for every input table
  functions/  Column expressions (validation, hashing, vector maths)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs with signature (spark, data_dir) -> DataFrame
  streaming/  Structured Streaming versions of the maintenance jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
