"""Data quality checks for cross-table consistency. Each check returns its findings as rows."""
