"""Structured Streaming forms of the click and behaviour jobs.

Every job reads a folder of arriving files, keeps its state in a checkpoint
folder and writes exactly once: file sinks commit through their own log, and
``foreachBatch`` sinks overwrite one folder per micro-batch id, so a batch
replayed after a restart replaces its own output instead of adding to it.
"""
