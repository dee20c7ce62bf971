"""cirrus: a Spark-native weather-forecast ETL and analytics library.

Raw forecast responses are landed per run, decoded and cleaned into a fixed
19-column forecast table partitioned by UTC day, upserted run by run, and
summarised by insight views and audits. Every operator takes and returns
DataFrames so that Spark plans and distributes the work.
"""

__all__ = ["schemas"]
