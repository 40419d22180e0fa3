"""Table readers, payload parsers and table sinks."""
