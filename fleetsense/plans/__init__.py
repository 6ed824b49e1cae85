"""Ready-to-run jobs: each ``job(spark, data_dir, ...)`` reads the tables of a folder and
returns one result DataFrame.  Keyword parameters default to the standard report settings
in :mod:`fleetsense.plans.defaults`.  Cross-check SQL constants beside a job state the same
result in plain SQL over the same tables, for cross-checking with another engine."""
