"""Structured Streaming jobs that incrementally update stored tables.

Each ``start_*`` function takes streaming DataFrames and a folder, and returns the running query. The folder
holds the query's checkpoint and its tables. A table commits each micro-batch atomically with its batch ID, so
a restarted job resumes where it stopped without double counting.

Payments can arrive over a year late and must still be counted, so no job uses a watermark.
"""
