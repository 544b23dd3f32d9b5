"""Ingestion of landed service responses into the raw logs, and log maintenance."""
