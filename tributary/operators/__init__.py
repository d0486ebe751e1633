"""Reusable DataFrame operators: changelogs and merges, windows, transactions, text, vectors."""
