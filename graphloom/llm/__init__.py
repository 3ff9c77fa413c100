"""Operations that prepare large text collections for training language models.

Every operator takes DataFrames and returns DataFrames.  Tables of documents have the columns ``doc_id``,
``text``, ``lang``, ``source`` and ``n_chars``; columns that an operator does not need may be missing, and
further ones do no harm.
"""
