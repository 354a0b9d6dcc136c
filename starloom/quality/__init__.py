"""Data profiling and quality audits for source feeds, loads and the star schema."""
