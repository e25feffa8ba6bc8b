"""Workforce models, trained with Spark MLlib and used to score all eligible rows."""
