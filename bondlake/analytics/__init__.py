"""Daily quote analytics: price series, market metrics, yield curves and approximate aggregates."""
