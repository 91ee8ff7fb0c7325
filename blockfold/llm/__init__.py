"""Corpus operators for building language-model training data: deduplication, language and
toxicity scoring, mixing, token counts and tokenization of document tables."""
