"""Incremental forms of the two pipelines on Structured Streaming.

Both use ``foreachBatch`` with a checkpoint: each micro-batch writes its
results to folders named by run or batch, so a batch replayed after a restart
rewrites the same output instead of applying twice."""
