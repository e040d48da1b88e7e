"""Operators for preparing text corpora for language-model training: near-duplicate and repeated-text
removal, quality, language, toxicity and personal-data filters, tokenising and token files.

Every operator takes DataFrames and column names and returns a DataFrame; ``corpus_jobs`` holds the
ready-to-run jobs over a folder of tables.
"""
