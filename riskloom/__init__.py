"""Credit-risk analytics on Spark: data quality, default models, lending policy and monitoring."""

__version__ = "0.1.0"
