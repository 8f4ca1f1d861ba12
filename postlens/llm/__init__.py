"""Preparation of text for language-model training.

Each module holds one operator: language identification, duplicate detection
over vectors and texts, token counting, toxicity, secrets, benchmark leaks,
sequence packing, sharding and page text. ``queries`` runs them over a folder
of tables.
"""
