"""Generic DataFrame operators.

Operators take column names and know nothing about the sales model; the
warehouse plans in :mod:`starlayer.plans` compose them.
"""
