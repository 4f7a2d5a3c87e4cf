"""Clean, load, audit and monitor large deliveries of species occurrence records with Apache Spark."""

__version__ = "0.1.0"
