"""Table operators: row transforms, running aggregates, event-time windows,
ranking, watermarks and late data, approximate aggregates and the surface for
callers' own functions."""
