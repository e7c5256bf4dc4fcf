"""Inputs: typed CSV and Parquet file sets, monthly trip files, REST pages, keyed JSON
responses and message topics."""
