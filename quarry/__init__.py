"""quarry: Spark jobs that take raw files and pages through to answers.

The package turns ragged text files into key-checked film tables and answers
join, aggregate and top-k questions over them, keeps the same files as a mixed
document collection for lookups, ranks the nodes of a link graph with
PageRank, extracts and summarises book listings from stored web pages, and
builds, trains and scores spam classifiers on mail.

Every function takes and returns Spark DataFrames (or Columns); nothing is
collected to the driver except fitted model weights and a few scalar
statistics.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
