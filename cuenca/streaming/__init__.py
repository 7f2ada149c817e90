"""Incremental versions of the curation pipelines on Structured Streaming.

Every stream keeps its progress in a checkpoint folder, so a stopped stream
resumes where it stopped: each input file is processed once. File sinks write
exactly once through their commit log; ``foreachBatch`` outputs are appended at
least once and read through views that ignore repeated rows, so results are
exactly-once without overwriting or deleting files.
"""
