"""Operators that prepare large text corpora and conversations for training language models."""
