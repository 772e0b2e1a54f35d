"""Preparing text corpora for language-model training: cleaning, de-duplication, mixing, output.

Operators take a DataFrame of documents (``doc_id``, ``text`` and whatever else it holds), read only
the columns that they name, and return new tables keyed by ``doc_id``. Columns that they do not read
never clash with the ones that they add. :mod:`quoteflow.llm.queries` applies each one to a stored corpus.
"""
