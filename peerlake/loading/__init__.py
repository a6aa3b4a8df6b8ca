"""Ingestion of CSV deliveries into the stored tables, and export of those tables."""
