"""Operators that prepare training data for language models: documents, web pages,
conversations and embeddings.  Each works on plain DataFrames and stands on its own."""
