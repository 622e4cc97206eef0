"""Ready-to-run jobs: each reads the raw tables under a folder and returns a
DataFrame.  Every job takes ``(spark, base_dir)`` plus keyword parameters with
the defaults used in the study."""
