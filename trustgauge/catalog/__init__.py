"""Catalog analytics: ownership history, dataset renames and lineage."""
