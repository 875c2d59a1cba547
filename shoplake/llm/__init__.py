"""Preparation of language-model training text: filters, near and exact duplicates,
tokens, packing, extraction and vector search, each as a Spark job over whole tables."""
