"""Load, validate, audit and analyse a shop's view and purchase events on Apache Spark."""

__version__ = "0.1.0"
