"""Sketches, trained models and fuzzy matching, which produce estimates or suggestions."""
