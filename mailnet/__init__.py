"""mailnet: communication-network analytics over raw mail, on Spark.

The package reads raw mail archives, header exports and relay delivery logs,
extracts who wrote to whom and when within an organisation, and builds a
weighted directed network over any time range. On top of it sit degree
rankings and distributions, graph measures, periodic reports, incremental
and streaming maintenance, and approximate sketches. Every operator is a
DataFrame function made of built-in Spark expressions, so Catalyst plans and
optimises whole pipelines.
"""

__version__ = "0.1.0"
