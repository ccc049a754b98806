"""Structured Streaming versions of the landing and monitoring jobs.

Sources are folders of Parquet files read with a declared schema, one file per trigger, so rows
may arrive in any order and grouping. Every query keeps its progress in a checkpoint folder and
can stop and restart without losing or repeating rows. None uses a watermark: no job drops a row
for arriving late, and their state (pages, weeks x outcomes, five-minute windows) stays small.
"""
