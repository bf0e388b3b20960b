"""DataFrame-to-DataFrame operators: cleaning, quality rules, dimensional modelling,
profiling, reports, delivery bookkeeping, approximate statistics, graph and models."""
