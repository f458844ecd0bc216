"""Structured Streaming jobs that ingest call files from an input directory.

Each job returns its active query. By default the query processes the available data and stops; restarted
with the same output directory, it resumes without data loss or duplicates. With `interval` it keeps
running. No job uses a watermark, because calls can arrive weeks late and must not be dropped.
"""
