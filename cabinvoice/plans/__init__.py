"""Dashboard reports, defined as lazy DataFrame plans.

Unless documented otherwise, reports count rows without deduplication and group by raw values:
nulls form their own group, and grouping is case- and whitespace-sensitive.
"""
