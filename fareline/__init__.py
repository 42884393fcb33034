"""fareline: a taxi-fare regression workflow written on Spark DataFrames.

Trips become keyed feature rows, the rows are joined to their fare labels, split
reproducibly, used to fit boosted regression trees, scored in batch with a
champion/challenger fallback, evaluated and explained with per-row tree Shapley
attributions.  Every step is a DataFrame transformation, so the rows stay on the
executors from the first scan to the last write.
"""

__version__ = "0.1.0"
