"""Course content audits: hierarchies, tests, attachments and service dependencies."""
