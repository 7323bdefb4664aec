"""A flight-operations warehouse on Spark: loads, models, quality checks and analyses."""

__version__ = "0.1.0"
