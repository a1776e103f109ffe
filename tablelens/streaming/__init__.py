"""Structured Streaming jobs that keep results current as input files arrive.

Every job keeps its progress (source offsets and operator state) in a checkpoint
folder, and writes its sink through ``foreachBatch`` into a folder per batch id,
overwriting that batch's folder only. A restarted job re-runs at most the last
unfinished batch with the same input, so that rewrite is idempotent: no input is
lost or counted twice, and the final result does not depend on where a run
stopped.
"""
