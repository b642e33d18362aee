"""caudal: long-tail product analytics and recommendation on Apache Spark.

Every job is a composition of DataFrame, SQL, MLlib and Structured Streaming
operations. Library functions take DataFrames (or a data folder and a
SparkSession) and return DataFrames; nothing is collected to the driver
except bounded model parameters that MLlib itself keeps there.
"""

__version__ = "0.1.0"
