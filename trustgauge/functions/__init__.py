"""Scalar column expressions, all independent of the session time zone and ANSI mode."""
