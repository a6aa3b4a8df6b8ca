"""Queries over the stored routines in a database catalog export."""
