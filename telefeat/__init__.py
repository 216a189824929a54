"""telefeat: subscriber feature exports and table hygiene on Apache Spark.

Turns a telecom operator's subscriber, demographic, device, billing, usage and call tables into
model-ready training records: each customer's latest history rows joined into one wide table,
zero-filled and published as CSV, in full, incrementally from a stored cursor, or continuously
with Structured Streaming. Around the export sit the table rules a relational source would have
enforced (types, lengths, keys, references, cascading deletes) as ordinary Spark jobs.
"""

from telefeat.sources.tables import SourceTables, load_sources, read_table

__all__ = ["SourceTables", "load_sources", "read_table"]
