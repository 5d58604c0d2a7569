"""DataFrame operators: staging and profiling, dimensions, the fact, constraint checks,
global ordering, semantic views, quality checks, refresh deltas and approximate KPIs."""
