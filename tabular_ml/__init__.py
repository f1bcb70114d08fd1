"""Binary classification on large tables with Spark, with customer churn as the worked example.

The package is a set of table-in, table-out operators built on the DataFrame API and
``pyspark.ml``.  Importing it starts nothing; only the sink functions write.

Layout:

* ``sources``   -- reading tables, parsing delivered CSV lines, CSV and report sinks.
* ``functions`` -- column-level helpers: keyed random draws, chi-square tail probability.
* ``operators`` -- reusable operators: extract de-duplication, change-feed merge, encoding,
  splits, exact and binned ROC AUC, chi-square selection, model fitting and tuning.
* ``plans``     -- the churn jobs themselves, one function per job, each taking
  ``(spark, data_dir)`` and returning a DataFrame.
* ``streaming`` -- Structured Streaming versions of ingestion, de-duplication, merge and scoring.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
