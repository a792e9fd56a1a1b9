"""Corpus preparation for language-model training: cleaning, deduplication, scoring,
mixing and packing of a ``documents`` table (doc_id, text, lang, source, n_chars)."""
