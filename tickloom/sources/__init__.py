"""Data sources and sinks: input directories, Kafka topics and catalog tables."""
