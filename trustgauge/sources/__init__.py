"""Schemas and readers for input tables, JSON payloads, CSV text and definition files."""
