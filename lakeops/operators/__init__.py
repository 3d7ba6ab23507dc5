"""Relational, window, mutation, schema and history operators over DataFrames."""
