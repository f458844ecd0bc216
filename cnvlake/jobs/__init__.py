"""Entry points that read inputs, apply the plans and write the results.

An input may be a path or a DataFrame. Jobs return their output, read back from storage.
"""
