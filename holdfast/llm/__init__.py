"""Text corpus preparation for language model training: cleaning, deduplication and layout.

Each operator takes and returns DataFrames; ``queries`` applies them to a directory of tables.
Nothing else in the library imports this package, so it can be excluded from a deployment.
"""
