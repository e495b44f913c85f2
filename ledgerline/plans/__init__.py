"""The jobs of the two pipelines and the reports built on them.

Each public job function takes ``(spark, tables_dir)``, reads the named
tables under ``tables_dir`` and returns a DataFrame; lower-level functions
take DataFrames so they can be composed and tested on small inputs."""
