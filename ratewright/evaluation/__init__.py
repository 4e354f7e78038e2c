"""Evaluation of models and submitted predictions against ground-truth ratings."""
