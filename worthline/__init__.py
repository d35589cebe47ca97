"""Customer value analytics on Spark: train and explain models on visit, order and cost logs."""

__version__ = "0.1.0"
