"""Data I/O: explicit schemas, table readers, raw-text parsers and idempotent sinks."""
