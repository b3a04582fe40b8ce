"""Structured Streaming jobs over file sources. Each returns its started query.

Every job can be stopped and restarted from its checkpoint without losing or duplicating rows.
Late rows are dropped only if a maximum lateness is configured.
"""
