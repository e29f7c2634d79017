"""Structured Streaming versions of the batch jobs.

Rows can arrive days late and must not be dropped, so there are no event-time watermarks. Each job matches its
batch counterpart regardless of arrival order and batch size, and restarts without losing or duplicating
rows. With a trigger ``interval`` such as ``"5 minutes"`` a job runs indefinitely; without one it processes
the available data and stops.
"""
