"""Adoption and community metrics for software projects, computed with Apache Spark."""

__version__ = "0.1.0"
