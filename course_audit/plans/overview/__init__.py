"""Reports that span all audits and tables: scorecards, data quality and custom reports."""
