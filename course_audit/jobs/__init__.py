"""Jobs that execute query plans. Each job writes its result and returns the written data.

A stateful job records its ownership of `folder` and rejects a folder owned by another job. The CLI
passes each job the same folder on every run. Without a folder, a job starts with empty state under
`spark.checkpoint.dir`.
"""
