"""Quality checks and abundance summaries for baited underwater video fish surveys, on Spark."""

__version__ = "0.1.0"
