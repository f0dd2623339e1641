"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory holds one Parquet dataset per input, as declared in :mod:`milepost.schemas`.
Queries that run a job point it at new tables in the cluster's shared directory and return its
output; the data directory itself is never modified.
"""
