"""martlake: a Spark-native retail sales warehouse.

Staged feeds (calendar, customer, product and store extracts, sale lines, CSV
drop files and run events) are cleaned, keyed and loaded into a Parquet star
schema, and reported on with DataFrame plans that Spark distributes.
"""

__version__ = "0.1.0"
