"""Warehouse jobs: each is a DataFrame plan over staged tables."""
