"""Pacemark computes daily reward points from step counts with Spark batch and streaming jobs."""

__version__ = "0.2.0"
