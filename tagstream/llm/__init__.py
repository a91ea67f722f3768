"""Operators that prepare large text collections for training language models.

Each module holds one operator with its own interface; ``tagstream.llm.jobs``
applies them to the ``documents`` and ``pages`` tables. Nothing else in the
library imports this subpackage.
"""
