"""DataFrame operators: parsing, running aggregates, final values, extension points."""
