"""Row-level expressions that take and return Columns."""
