"""Streaming jobs. Each returns its running query and resumes from its checkpoint on restart.

By default a query processes the available data and stops; pass a trigger interval as `every` to
keep it running.
"""
