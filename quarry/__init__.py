"""quarry: analytics jobs for shop, ratings, ad-click, change-capture, lending,
claims, log, traffic, player-season, machine-learning and graph data, written as
Spark DataFrame plans.

Every job is a plain function. Operators take DataFrames and return lazy
DataFrames; ``run_*`` functions take a SparkSession and the folder holding the
input tables, read what they need and hand back the result without collecting it.
"""

__version__ = "0.1.0"
