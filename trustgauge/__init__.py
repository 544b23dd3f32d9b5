"""Data-governance scorecards on Spark: dataset quality, environment maturity and release gates."""

__version__ = "0.1.0"
