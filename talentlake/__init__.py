"""Job-listing analytics on Spark.

Pages fetched from job boards become parsed postings, normalized postings, a
five-table listing model stored per run date, and faceted searches over it.
"""

__version__ = "0.1.0"
