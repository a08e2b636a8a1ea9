"""Profiling and modelling of app-store listings and similar datasets on Spark."""

__version__ = "0.1.0"
