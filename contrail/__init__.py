"""contrail: flight-record analytics and delay prediction on Spark DataFrames.

Ingests landed flight CSV lines into a typed table, computes traffic, delay, punctuality, speed and
correlation statistics by airport, carrier, aircraft and weekday, writes them as report tables, and
trains and applies a decision tree that predicts long departure delays. Batch jobs use DataFrames and
``pyspark.ml``; the running counts and scoring also run as Structured Streaming queries.
"""

__version__ = "0.1.0"
