"""Structured Streaming jobs over landing drop folders.

A drop folder receives files of listed landing records (``source_file,
record_pos`` and the nine text fields, one JSON object per line) or of
landing objects (Parquet).  Files may arrive in any order and hold any
grouping of landing files.  Every job keeps its progress in a checkpoint
folder, so a stopped job restarts after the last committed batch.
"""
