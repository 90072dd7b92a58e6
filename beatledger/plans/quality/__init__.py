"""Data quality checks and audits of the incident tables. Review their results before relying on the reports."""
