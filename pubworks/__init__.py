"""Build, enrich and analyse publication datasets with PySpark."""

__version__ = "0.1.0"
