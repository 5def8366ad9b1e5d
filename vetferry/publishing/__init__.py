"""Populate a target store and keep it in sync as exports are corrected, extended or withdrawn."""
