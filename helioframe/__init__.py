"""helioframe: Spark-native preparation, analysis and forecasting of many solar and weather series at once.

Every operator takes and returns a DataFrame. Series are identified by key columns, so one call
processes every sensor, site, route or station in parallel. See README.md for the job catalogue.
"""

__version__ = "0.1.0"
