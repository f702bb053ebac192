"""Retail and auction pipelines composed from the operators."""
