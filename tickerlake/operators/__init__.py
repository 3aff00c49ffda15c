"""DataFrame operators, grouped by the kind of market data they work on."""
