"""Tests for the text and embedding operators."""
