"""tabsift: take a messy flat table to an evaluated binary classifier on Spark.

The library profiles missing values and category frequencies, filters,
deduplicates and imputes rows, encodes categories, measures association with
a binary label (chi-square, Pearson) and trains and scores logistic
regression with and without cleaning. Every step is a DataFrame (or
``pyspark.ml``) operation that keeps row data on the cluster.

Subpackages:

* ``functions`` - column expressions (number parsing, name resolution).
* ``sources``   - readers: header CSV files and tables of raw CSV lines.
* ``operators`` - reusable table operators (profiling, cleaning, imputing,
  encoding, association, modelling, ordering).
* ``plans``     - the subscriber study: cleaning recipe, branches and the
  named jobs built from the operators.
* ``streaming`` - Structured Streaming jobs over arriving CSV extracts.
"""

__version__ = "0.1.0"
