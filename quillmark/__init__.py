"""quillmark: text analytics and classification on Spark DataFrames.

Author style profiling, sentiment models, recipe cuisine classification,
tuning-log analysis and trend-to-news matching, written as DataFrame jobs
that Catalyst plans and Spark distributes.
"""

__version__ = "0.1.0"
