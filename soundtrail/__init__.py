"""soundtrail: listening-event analytics on Spark.

Enrich listening events from a song catalog, set aside the events that do not
match, compute per-user sessions in event time, detect artist streaks and
repeated plays, and read and write JSON and framed Avro topic payloads. Every
job is a DataFrame plan, so the same operators run on tables and on streams.
"""

__version__ = "0.1.0"
