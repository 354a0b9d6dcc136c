"""Runnable jobs. Each reads its inputs, applies library transformations and writes its outputs.

A job is a public function `job(spark, location, **options)` that returns its result as a
DataFrame. `location` is the input, as described in `starloom.sources.inputs`. Common options:

- `warehouse`: the star schema that a job loads or compares against. Load jobs initialize a new
  warehouse from the star schema tables at `location`, if there are any.
- `output`: the directory for reports and derived tables.

If these are omitted, a job writes to its own directory under `spark.checkpoint.dir`.
"""
