"""tablelens: batch analytics on tables and text, written as Spark DataFrame plans.

Subpackages:

* ``sources``   -- file readers and writers, catalog tables and partitions.
* ``functions`` -- column expressions (calendar parts, tokens, delimited fields).
* ``operators`` -- reusable DataFrame operators (grouped statistics, exact
  quantiles, ranks and running totals that scale past one task, correlations).
* ``plans``     -- the named queries and jobs over the air-quality feed, the
  staff and sales warehouse, the daily score files and the text notes.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
