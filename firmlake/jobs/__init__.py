"""Batch entry points: they take inputs and targets, publish tables or files, and log the result."""
