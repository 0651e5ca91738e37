"""Preparing text corpora for language-model training: operators on documents, pages and embeddings."""
