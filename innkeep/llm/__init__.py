"""Corpus operators for language-model training data.

Each module holds one operator on a DataFrame of documents, vectors or pages:
toxicity scores, token counts, near-duplicate groups, repeated-passage removal,
source mixing, BPE encoding, vector search, quality scores and web archives.
``queries`` applies them to the tables of one folder.
"""
