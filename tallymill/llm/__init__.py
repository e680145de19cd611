"""Preprocess a text corpus for language model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

* null text is treated as empty, and long text is never truncated;
* each row is a separate document, even if its ``doc_id`` is null or duplicated;
* empty input produces empty output;
* other columns are ignored, regardless of name. Operators that pass them through overwrite any
  that share a name with an output column.

Nothing else in the library depends on this package.
"""
