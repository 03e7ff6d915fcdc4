"""DataFrame-to-DataFrame operators: summaries, keyed merges, spatial grouping."""
