"""Data quality: required build checks, source audits, and run-to-run monitoring."""
