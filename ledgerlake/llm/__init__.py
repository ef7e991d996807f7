"""Operators that prepare text for training language models: filtering,
deduplication, mixing, sharding, search and tokenization of documents."""
