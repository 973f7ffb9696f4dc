"""Structured Streaming versions of the jobs.

Publishers can revise observations of any age, so these streams have no watermarks and never drop late data.
Results are independent of arrival order and micro-batch boundaries, and a stream restarted on the same
warehouse resumes without losing or duplicating rows.
"""
