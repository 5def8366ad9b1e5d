"""Profiles of the exports, and counts, totals and samples of the migrated data."""
