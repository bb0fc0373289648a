"""Preparation of text corpora for training language models: cleaning, secrets, token files,
packing, sharding, licences, near copies, repeated passages, benchmark leaks and toxicity.

Operators take a DataFrame of documents and name the columns they use; other columns are
neither read nor required. ``queries`` applies them to stored tables."""
