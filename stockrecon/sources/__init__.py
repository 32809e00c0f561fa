"""Source tables, extracts, stage tables and file exports."""
