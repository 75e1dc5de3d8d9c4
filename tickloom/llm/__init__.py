"""Corpus preparation for language-model training: filtering, deduplication, tokenization, packing and archiving.

A *document* is a row with a long ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and invalid UTF-8 bytes as replacement characters;
- each document is processed whole, so task memory scales with the longest document and not with table size;
- every input row produces a result, including duplicates and rows with a null ID; empty input produces empty output;
- other columns pass through, except that an output column replaces an input column of the same name.

Nothing else in the library depends on this package.
"""
