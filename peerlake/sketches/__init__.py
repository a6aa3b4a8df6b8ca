"""Approximate aggregates from mergeable sketches, using a single scan and a bounded shuffle."""
