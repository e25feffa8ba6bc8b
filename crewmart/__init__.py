"""Maintain, audit and report on an HR star schema built from full employee extracts with Spark."""

__version__ = "0.1.0"
