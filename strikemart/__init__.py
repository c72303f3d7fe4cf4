"""Option-chain and daily-bar marts on Apache Spark."""

__version__ = "0.1.0"
