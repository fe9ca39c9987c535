"""Streaming jobs that incrementally update a table as files arrive in the source tables.

Each call processes the files that arrived since the last call with the same `output_dir`,
`files_per_batch` at a time, and returns the stored table. Processing is exactly-once: interrupting
a job never loses or duplicates data.

Rows can arrive months late and must still be counted, so no watermark could evict them from a state
store. State is kept in Parquet tables next to the output instead. Each micro-batch uses them in a
regular batch query, which pre-aggregates duplicates before the shuffle and mitigates key skew.
"""
