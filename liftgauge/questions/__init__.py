"""Batch execution of analysts' saved SQL queries against the email and channel tables."""
