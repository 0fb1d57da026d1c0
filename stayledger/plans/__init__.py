"""Batch jobs. Each takes a SparkSession and a source of input tables, and returns its result."""
