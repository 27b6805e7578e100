"""Data quality checks, reports, and audits for issues that the checks cannot detect."""
