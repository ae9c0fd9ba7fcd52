"""Analyses of the auxiliary tables: job candidates, student scores and product sales."""
