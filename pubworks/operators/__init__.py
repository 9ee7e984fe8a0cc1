"""General-purpose, skew-tolerant DataFrame operators: no key's rows have to fit in one task."""
