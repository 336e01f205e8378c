"""Text corpus preparation for language-model training.

Operators take a DataFrame of documents with a long ``doc_id`` and a string ``text``; some also read
``lang`` or ``source``. Operators that return a report select their input columns first, so extra
columns cannot cause name collisions. Nothing else in the library imports this package.
"""
