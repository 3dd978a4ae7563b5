"""Data sources and sinks: feed schemas, input folders, output stores and Kafka."""
