"""tidewater: event-feed and warehouse jobs expressed as Spark DataFrame plans.

Three families of jobs live here:

* calls   - a police service-call feed: decoding, deduplicated hourly counts
            labelled from a radio-code lookup, lateness and delay reports.
* transit - a transit status board: station dimension, platform occupancy
            folded from arrival messages, turnstile totals, current weather,
            routes, ridership estimates.
* orders  - a rolling seven-day sales/returns extract, staged as tables and
            exported over JDBC.

Every transform is a plain function from DataFrames to DataFrames, so the same
code runs on a batch table or a streaming DataFrame.  Job functions in
``tidewater.plans`` take ``(spark, tables_dir)`` and read the feed tables as
Parquet.
"""

__version__ = "0.1.0"
