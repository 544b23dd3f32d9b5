"""Alert log analysis: owner routing, incident grouping and volume monitoring."""
