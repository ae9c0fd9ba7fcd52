"""Reading tables and CSV exports, and publishing results."""
