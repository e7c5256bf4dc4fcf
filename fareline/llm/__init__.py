"""Preparation of text for language-model training, as Spark jobs.

Each module holds one operator: near-duplicate detection, benchmark decontamination,
language identification, source mixing, chat formatting, quality rules, language-model
scoring, secret detection, quality classification and removal of repeated passages.
"""
