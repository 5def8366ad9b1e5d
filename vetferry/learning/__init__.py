"""Lightweight models trained on a clinic's history to predict expected values for its exports."""
