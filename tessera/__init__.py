"""Batch analytics on Spark DataFrames.

Three families of jobs:

* weather station statistics over daily readings (means per station and per
  station-year, mergeable summaries, year-ordered series, reports);
* link-graph extraction from page dumps and PageRank in adjacency-list and
  sparse-matrix form, with top-k ranking;
* binary classification with three bagged random forests and a majority vote.

Every operator takes and returns DataFrames; planning and execution are left
to Spark.
"""

__version__ = "0.1.0"
