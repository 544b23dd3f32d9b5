"""Environment maturity scorecard: weighted checks, a status log, and scoring runs."""
