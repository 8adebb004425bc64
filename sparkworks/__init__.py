"""sparkworks: Spark-native batch and streaming jobs for logs, dimensions, orders,
reviews, screenings and images.

Every job is a plain function over Spark DataFrames. Data locations, keys, dates
and seeds are arguments; nothing is read from a fixed path.
"""

__version__ = "0.1.0"
