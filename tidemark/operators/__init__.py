"""Operators: DataFrame-to-DataFrame functions, usable with ``df.transform``."""
