"""Quality scorecard deployment, score history and reporting."""
