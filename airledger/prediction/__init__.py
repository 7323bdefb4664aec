"""Predictive models trained on historical flights."""
