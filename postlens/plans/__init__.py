"""Runnable queries: each function takes a session and the folder of the tables."""
