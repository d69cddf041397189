"""quarry: Spark-native data jobs for transit ridership, pay records, station
graphs, drug-interaction graphs, news and clinical text, status feeds and
radiograph datasets.

Every job is a function from DataFrames (or a table folder) to a DataFrame,
expressed with the DataFrame API so that Catalyst prunes columns, pushes
filters into the Parquet scan and plans the shuffles.
"""

__version__ = "0.1.0"
