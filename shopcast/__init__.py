"""shopcast: store-sales forecasting on Apache Spark.

Training, scoring, drift monitoring and folder watching for daily store
sales, written as DataFrame, ML Pipeline and Structured Streaming jobs.
"""

__version__ = "0.1.0"
