"""Analyses of the friendship, recommendation and payment networks."""
