"""Learned models that complement the rule-based score."""
