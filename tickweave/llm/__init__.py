"""Text-corpus operators: archives, personal data, sharding, toxicity, packing,
fingerprints, quality, nearest codes, tokens, near-duplicate joins, conversation repair,
hard negatives and benchmark passages.

Every operator takes and returns DataFrames; ``jobs`` applies each to a folder of
tables. Nothing outside this package imports it.
"""
