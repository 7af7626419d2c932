"""A Spark data warehouse that ranks coffee markets from raw supply, population and country files."""

__version__ = "0.1.0"
