"""Readers for the paginated API, landed page files, baseline CSVs and stored input tables."""
