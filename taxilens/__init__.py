"""taxilens: trip-record analytics on Spark.

Reads metered taxi trips and a zone dimension, drops invalid trips by named rules, derives
duration, fare-rate and calendar columns, attaches pickup and dropoff zones, and publishes the
enriched detail with borough, hourly and weekend reports, as a batch refresh or incrementally with
Structured Streaming. Every step is a lazy DataFrame transformation built from Spark's own
operators.
"""
