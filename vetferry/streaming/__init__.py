"""Incrementally update target and control tables as export files arrive.

Exports contain historical data, so streams use no watermarks and never drop late rows. Each stream checkpoints
to the store, and restarting it on the same store resumes without losing or duplicating rows.
"""
