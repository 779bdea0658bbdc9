"""Operators and a pipeline for language-model training corpora."""
