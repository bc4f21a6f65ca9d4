"""smogline: cleaning and scoring of air-quality sensor readings on Spark.

Readings arrive as JSON messages (Kafka-shaped rows) or as CSV landing files. The library
decodes them, removes repeated readings per 100-record batch, reduces min/max pairs to
midpoints, fills gaps with batch means, scores a weighted pollution index and checks every
row against the stored tables' types before it is written. Analytics over the stored
cleaned table (daily, hourly and monthly views, repeats, gaps, approximations, forecasts)
run on the same session.

Everything is expressed with DataFrame operations so that Catalyst plans it and the work
is partitioned across the cluster.
"""

__version__ = "0.1.0"
