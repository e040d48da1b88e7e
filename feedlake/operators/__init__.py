"""DataFrame operators: payload verdicts and parsing, snapshots, tables, quality checks and analytics."""
