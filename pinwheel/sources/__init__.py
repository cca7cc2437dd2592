"""Sources and sinks: the topic, the archive bucket, the relational source table and the serving tables."""
