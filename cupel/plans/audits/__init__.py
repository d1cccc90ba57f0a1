"""Reports on the audit logs of all jobs with a data quality gate."""
