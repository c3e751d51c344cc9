"""Uplift modelling on Spark: identify loyalty-card clients who are more likely to buy when contacted."""

__version__ = "0.1.0"
