"""The cleaned listings table and the dashboard views and BI measures derived from it."""
