"""Preparing text corpora for language-model training: de-duplication,
extraction, archiving, language identification, tokenisation and packing."""
