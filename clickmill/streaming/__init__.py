"""Structured Streaming versions of the batch jobs.

Each job stores its output and checkpoint in one directory and can restart from it without losing or
duplicating input. By default, ``start`` processes the available data and stops; given a trigger interval
such as ``"5 minutes"``, it keeps running. No job uses a watermark, so late rows are never dropped.
"""
