"""Maintenance of stored tables: repair, peer erasure and monthly archiving."""
