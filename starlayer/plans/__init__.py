"""Warehouse plans: the silver and gold tables, checks and reports built from
the generic operators."""
