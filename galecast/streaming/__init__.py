"""Structured Streaming forms of the scheduled jobs.

Every stream reads newly landed files (a folder or glob of Parquet files),
keeps its progress in a checkpoint folder of the lake, and writes with the
micro-batch id in the output's name, so a batch replayed after a failure
rewrites the same output instead of adding to it.  ``availableNow`` runs
process everything landed so far and stop.
"""
