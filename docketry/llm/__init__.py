"""Operators that prepare a text corpus for training language models.

Nothing else in docketry imports this package. See `corpus` for the edge-case handling shared by all operators.
"""
