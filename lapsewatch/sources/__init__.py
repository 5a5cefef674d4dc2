"""Data sources and sinks: schemas, stored tables, Avro extracts and run directories."""
