"""DataFrame-to-DataFrame building blocks of the two pipelines."""
