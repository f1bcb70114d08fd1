"""Reusable table operators: de-duplication, merge, encoding, splits, metrics, selection, models."""
