"""DataFrame operators: parsing, windows, joins, pairing, aggregation and dedupe.

Each function takes and returns DataFrames and works unchanged on streaming input
unless its docstring says it is batch-only.
"""
