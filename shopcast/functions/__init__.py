"""Column expressions shared by the jobs: calendar parts, holiday codes, null handling."""
