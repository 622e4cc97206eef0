"""Vocabularies and column expressions shared by the operators."""
