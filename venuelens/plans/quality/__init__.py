"""Audits of the cleaning rules, and the strict cleaning used for statistics and models."""
