"""Predictive models trained on data before a cutoff date and evaluated on data after it."""
