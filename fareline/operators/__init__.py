"""Relational building blocks, data-quality checks, table materializations and graph and sketch operators."""
