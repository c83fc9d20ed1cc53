"""Operators that turn a raw document corpus into training data.

Each module holds one operator with its own general interface and the job
that runs it over a folder of corpus tables: near-duplicate detection,
document fingerprints, repeated-line removal, toxicity and quality
scoring, language-model scoring, vector search, sequence packing, secret
scanning and subword encoding.
"""
