"""Relevance models fitted with MLlib from curator labels."""
