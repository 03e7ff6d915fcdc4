"""Domain workflows built from functions, sources, operators and sinks."""
