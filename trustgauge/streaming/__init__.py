"""Structured Streaming jobs that incrementally update the logs, scores and decisions.

Watermarks are opt-in because data can arrive days late and must still be counted. Every job can be
stopped at any point and restarted from the same location.
"""
