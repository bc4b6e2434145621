"""Analyses that compose the operators into DataFrame transformations."""
