"""Operators for preparing text corpora for language-model training.

Row-wise operators (quality, language ID, BPE, fingerprints) add columns to a
DataFrame; set-wise operators (near-duplicates, decontamination, language
model, token store, chat formatting) return new tables.  Nothing outside this
subpackage imports it.
"""
