"""Operators that turn a corpus of documents into training data for language models.

Nothing else in the library imports this package. It requires the `llm` extra: `xxhash` and `tokenizers`.
"""

from vitalstrata.session import register_pickle_by_value

register_pickle_by_value(__name__)
