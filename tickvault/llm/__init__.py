"""Corpus preparation for language-model training: filtering, de-duplication, masking, sharding,
tokenizing, packing and vector search, each as an operator on DataFrames."""
