"""Operators for preparing language-model training data.

Each module holds one operator over plain DataFrames: ``packing``, ``chat``,
``toxicity``, ``secrets``, ``quality_rules``, ``quality_model``, ``length_histogram``,
``warc``, ``simhash``, ``decontamination``, ``mixing``, ``turn_repair`` and ``token_alignment``. ``queries`` applies them to the tables of
a folder. Nothing else in the library depends on this package.
"""
