"""Text and embedding preprocessing for LLM training data.

Operators take and return DataFrames; ``queries`` applies each one to its input table. The rest of
the library does not depend on this package.
"""
