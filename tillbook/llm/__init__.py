"""Operators that prepare a text corpus for training language models: mixing,
decontamination, extraction from HTML, token counts, quality, language and
toxicity scores, secret scans, near-duplicate detection and exact top-k
search.  ``jobs`` applies each of them to a data folder."""
