"""Data quality checks for feeds and tables. They report findings and never fail a job."""
