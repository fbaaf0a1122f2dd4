"""Detect and handle missing values, duplicates, type errors and invalid values in any table."""
