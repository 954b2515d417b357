"""Prepare text corpora for language-model training: filter, deduplicate, tokenize and pack.

Every operator takes and returns a DataFrame. Unless documented otherwise, it preserves all input
rows, including duplicates, and adds its output columns, overwriting any input columns with the
same names. Nothing else in the library depends on this package.
"""
