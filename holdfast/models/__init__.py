"""Fitting, tuning, scoring and explaining binary classifiers."""
