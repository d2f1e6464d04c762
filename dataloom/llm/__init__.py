"""Operators for preparing language-model training data.

Each module holds one operator over the tables ``documents``, ``labels``,
``benchmark`` or ``conversations``; ``corpus_pipeline.py`` at the top of the
repository chains five of them.
"""
