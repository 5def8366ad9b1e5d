"""Dry-run an operation with the real exports and a temporary store before applying it to the live store."""
