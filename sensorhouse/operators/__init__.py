"""DataFrame-to-DataFrame operators: cleaning, gold aggregates, reports, checks,
profiling, incremental loads, layout upkeep and statistics."""
