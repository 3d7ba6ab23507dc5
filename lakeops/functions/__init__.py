"""Scalar column functions: strict JSON field access and reading-level derivations."""
