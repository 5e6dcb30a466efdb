"""Data quality checks. Parquet enforces no constraints, so each constraint type has a job that reports violations."""
