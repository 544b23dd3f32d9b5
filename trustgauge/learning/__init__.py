"""Machine learning models that infer missing metadata and help prioritize governance work."""
