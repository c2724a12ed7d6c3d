"""Runnable jobs: each takes a SparkSession and the folder of raw tables and
returns the job's result DataFrame, built lazily from the operators."""
