"""Semantic analysis: embeddings, clustering and projections."""
