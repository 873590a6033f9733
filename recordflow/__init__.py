"""recordflow: batch and streaming jobs over line files, wide-column cells and access logs.

Every job is a function from DataFrames (or storage locations) to DataFrames, built from
Spark's own column expressions so that Catalyst can prune, push down and plan it.
"""

__version__ = "0.1.0"
