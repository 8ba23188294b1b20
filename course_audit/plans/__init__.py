"""Audit plans. Each takes `(spark, source)` plus its own parameters and returns a DataFrame.

`source` is a snapshot folder, a `Database` or an open `Site`. Plans do not write output; `course_audit.jobs`
does. The `.sql` file named after each plan contains the equivalent DuckDB query.
"""
