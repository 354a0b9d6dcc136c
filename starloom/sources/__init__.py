"""Readers for landing tables, delivered CSV files and the persisted star schema."""
