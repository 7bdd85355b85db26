"""Preparing text corpora for training language models.

Each module holds one operator over a ``documents`` table (``doc_id``,
``text``, ``lang``, ``source``) or a ``pages`` table (``page_id``, ``url``,
``html``), plus the job that applies it to stored tables.  Tasks that run
Python import this package, so it has to be installed on the executors.
"""
