"""Preparing text and vectors for training language models.

Each module holds one operator that takes DataFrames and returns DataFrames, plus
a thin job ``(spark, root)`` that runs it over the tables of a folder:

* ``near_vectors``   - near-duplicate embeddings by sorted projection passes
* ``quality``        - co-trained quality classifier
* ``near_documents`` - near-duplicate documents by order MinHash
* ``vector_search``  - nearest neighbours by adaptive dimension scans
* ``shards``         - contiguous shards of equal bytes
* ``toxicity``       - toxic passages by maximum-scoring segments
* ``personal_data``  - personal data and the terms that disclose it
* ``packing``        - fixed-length token windows by dynamic programming
* ``chat``           - reply trees formatted as conversations with a loss mask
* ``byte_bpe``       - byte-level BPE by tree reduction
* ``whitening``      - embeddings projected on scaled leading components
* ``repetition``     - texts that repeat themselves, by suffix arrays
* ``filter_audit``   - what filters remove, for every order of applying them
"""
