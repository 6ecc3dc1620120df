"""Column-level functions: cleaning, URL building, type inference and the per-page HTML reader."""
