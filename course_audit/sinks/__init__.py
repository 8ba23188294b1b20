"""Output sinks. Writes never overwrite or delete data: each new version of a result supersedes the previous one."""
