"""quarry: applied data-science jobs as Spark DataFrame plans.

Sub-packages:

* ``sources``   – declared table schemas, readers, writers and quarantine helpers.
* ``functions`` – column expressions (dates, text, geometry, hashing, ratios).
* ``operators`` – reusable DataFrame operators (ranking, splits, aggregation,
  windows, encoders, regression, evaluation, neighbours, recommendation).
* ``plans``     – the analyses themselves, one module per subject area; every
  public job takes ``(spark, data_dir)`` and returns a DataFrame.
* ``streaming`` – Structured Streaming jobs over the message feed.
"""

__version__ = "0.1.0"
