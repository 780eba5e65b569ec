"""Bronze, silver and gold jobs for a directory of breweries, on Apache Spark."""

__version__ = "0.2.0"
