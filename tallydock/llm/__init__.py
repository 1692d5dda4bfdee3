"""Operators that turn a raw corpus into training data for language models.

==================== ==========================================================================
``toxicity``         detects toxic passages and scores documents by them
``simhash``          clusters near-duplicate documents
``passage_dedup``    deduplicates paragraphs and passages across documents
``embedding_dedup``  clusters near-duplicate embeddings by cosine similarity
``neighbours``       runs batch nearest-neighbour search
``secret_scan``      detects and redacts credentials
``mixing``           upsamples or downsamples sources to match target weights
``chat``             repairs the role order in conversations and renders them
``packing``          packs token ids into full sequences of several lengths
``token_shards``     stores token ids in compressed, searchable shards
==================== ==========================================================================

``queries`` runs each operator on a folder of tables. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
