"""Versioned vet directory and invoice enrichment."""
