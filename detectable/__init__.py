"""Sensitivity (minimum detectable effect) of A/B experiments on Spark.

Users are hashed into buckets several times with different salts; the
spread of a metric between buckets gives its variance, and the variance
gives the smallest relative change an experiment could detect.
"""

__version__ = "0.1.0"
