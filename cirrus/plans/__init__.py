"""End-to-end jobs: the day-partitioned table, the ETL run, rebuilds and the insight views."""
