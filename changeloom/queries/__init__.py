"""Jobs and reports exposed as `(spark, inputs) -> DataFrame` functions.

`inputs` is either a data directory (see `changeloom.sources.dataset.Dataset`) or a
`workspace.Locations` pointing to a stored log or a published warehouse. Inputs are read-only.
Queries write to a new scratch directory under `spark.checkpoint.dir`; the CLI runs the same jobs
against persistent directories.
"""
