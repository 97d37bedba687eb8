"""Column-expression helpers: time, text rendering, JSON and Avro payloads."""
