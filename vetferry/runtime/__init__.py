"""Spark runtime utilities for shared storage, size estimates and concurrent actions."""
