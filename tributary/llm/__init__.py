"""Operators for preparing language-model training data: each works on a DataFrame of whole texts.

Column names are arguments; other columns pass through or are ignored, whatever they are called.
"""
