"""Build, validate and analyse a property graph from relational evidence tables with PySpark."""

__version__ = "0.1.0"
