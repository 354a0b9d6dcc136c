"""Expressions for feed parsing, calendar attributes and report measures.

The text parsers take and return SQL strings. They are applied to dozens of columns at once, and a
SQL expression needs one JVM call where the equivalent `Column` would need hundreds.
"""
