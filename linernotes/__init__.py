"""Load, check, profile and analyse a music catalogue with Spark."""

__version__ = "0.1.0"
