"""Sources and sinks: table reads, partitioned writes, catalog tables and the topic source."""
