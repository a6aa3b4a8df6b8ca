"""Batch and single-event writes for reviews, autograder results, points and XP.

Each module provides pure functions that compute the changes. Functions that take a ``Warehouse``
commit those changes atomically and are idempotent, skipping input that was already processed.
"""
