"""Load, check and analyse keyed daily time series, such as weather per city, on Spark."""

__version__ = "0.1.0"
