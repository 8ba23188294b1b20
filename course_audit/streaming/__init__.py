"""Streaming audits that incrementally update an output table as new files arrive in a snapshot.

Each job processes the files added since its last checkpoint in `folder`, updates its table there, and
returns the table. Schedule it as often as the table should be refreshed; results do not depend on
arrival order or micro-batch boundaries.
"""
