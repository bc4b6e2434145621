"""Isolation forest for detecting anomalous combinations of amount, payment and party averages.

See Liu, Ting and Zhou, "Isolation Forest", ICDM 2008.
"""
