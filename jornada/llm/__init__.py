"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface over any table that
has the named columns; ``corpus_queries`` applies them to the standard tables.
Operators that run Python inside tasks stream Arrow batches, so a task's memory
follows the size of a batch, not of its partition. Tables that several steps
share are written once under the cluster's shared checkpoint folder.
"""
