"""Operators that turn a raw text corpus into training data: scoring, near and
exact deduplication, secret and licence scans, language identification, source
mixing and tokenisation.

Each module holds one operator with its own interface on DataFrames, and beside
it the job of (spark, tables_dir) that applies it to a tables folder."""
