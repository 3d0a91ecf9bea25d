"""Column-level helpers: casts, keys, dates, labels, and geography and XML decoding."""
