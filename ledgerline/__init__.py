"""Spark jobs that keep a warehouse shipment table in step with its source and
roll raw load-time metric documents up into daily tables.

Subpackages:
  functions  -- Column-level expressions (cleansing, JSON field reading, dates)
  operators  -- DataFrame-to-DataFrame building blocks (merge, flatten, roll up)
  sources    -- readers and writers for the warehouse tables, files and JDBC
  plans      -- the jobs, each a function of (spark, tables_dir)
  streaming  -- incremental forms of the two pipelines on Structured Streaming
"""
