"""Jobs and reports, grouped by subject.

Each is a function of (spark, data_dir, workspace=None, *, options) that returns a DataFrame. The
`ensure_*` functions build persisted outputs, or reuse them if already complete. Each
`<subject>_sql` module holds the equivalent DuckDB queries, which the tests use as a reference.
"""
