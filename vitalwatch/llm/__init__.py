"""Preparing text, web pages and embeddings for language-model training, at corpus scale."""
