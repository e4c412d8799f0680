"""Table catalog lookups, browsing queries and drift detection between environments."""
