"""Spark ML stages and models, all of which can be saved and loaded."""
