"""Starloom: a dimensional sales warehouse on plain Apache Spark."""

__version__ = "0.1.0"
