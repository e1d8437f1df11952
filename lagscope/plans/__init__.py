"""Named jobs: each reads the tables it needs from a folder and returns a
DataFrame.  Every function takes ``(spark, tables_dir)`` plus keyword
parameters with the documented defaults."""
