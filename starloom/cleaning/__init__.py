"""Parse the raw export and staging feeds into typed order lines."""
