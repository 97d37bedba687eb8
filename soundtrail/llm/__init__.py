"""Preparation of text corpora for language models: deduplication, quality rules
and classifiers, decontamination, secret and personal-data detection, tokenisation."""
