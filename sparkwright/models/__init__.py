"""Model fitting and evaluation on Spark."""
