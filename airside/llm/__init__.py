"""Text corpus preprocessing for language model training.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``, and read no other columns
unless documented. Null text is treated as an empty string, and empty input gives an empty result.
"""
