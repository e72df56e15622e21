"""DataFrame transformations for any table described by a ``TableSpec``.

Naming conventions (with or without a ``_df`` suffix): ``raw`` is an unprocessed labelled table,
``samples`` are its valid rows deduplicated by id, ``records`` are rows with feature columns, and
``scored`` rows include model scores.
"""
