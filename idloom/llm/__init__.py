"""Operators that turn a raw text corpus into training data. The rest of the library does not use them."""

from idloom.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
