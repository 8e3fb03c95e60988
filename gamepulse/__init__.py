"""gamepulse: daily game and advertising analytics on Spark.

The package turns ad, gameplay and payment logs into per-game, per-channel
daily reports and publishes them to keyed serving tables.  Everything is
expressed with the DataFrame API so Catalyst can prune, push down and plan
the joins; no Python runs per row.

Layout
------
- ``sources``   reading the input tables with declared schemas, day-partition
                scans, finished-file filtering and typed landing with quarantine
- ``functions`` column expressions: event-time parsing, day bounds, code tables
- ``operators`` reusable DataFrame operators: attribution joins, channel spines,
                conditional and distinct aggregation, zero filling, ranking, sketches
- ``plans``     the reports and analyses built from those operators
- ``sinks``     keyed upserts, day-partitioned file tables, JDBC, text export
- ``streaming`` Structured Streaming versions of the daily reports
"""

__version__ = "0.1.0"
