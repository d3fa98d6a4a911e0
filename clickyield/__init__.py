"""Click-to-conversion analytics on Spark.

The library attributes late conversion callbacks to ad clicks, cleans and
profiles the attributed-click export, computes trailing and time-decayed
features, enriches, samples and encodes training rows, trains and evaluates
conversion models, and learns embeddings of numeric tables.  Every step is a
function from DataFrames to DataFrames (or a writer of them), so a job is a
composition that Catalyst plans as a whole.
"""

__version__ = "0.1.0"
