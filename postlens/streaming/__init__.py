"""Structured Streaming jobs over landed post pages.

Pages land as JSON Lines files in a landing folder; each job reads them with
the fixed post schema, keeps its state in Spark's state store or in tables beside
its output, and writes each micro-batch so that running it again changes
nothing. A restart resumes where the last committed micro-batch ended.
"""
