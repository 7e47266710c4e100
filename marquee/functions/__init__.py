"""Column-level helpers: exact ratios, zone-free time, text and policies."""
