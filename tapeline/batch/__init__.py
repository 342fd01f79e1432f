"""Batch steps for loading, mirroring and archiving tables."""
