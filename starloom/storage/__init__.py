"""Storage layer for the warehouse, published outputs and shared scratch space."""
