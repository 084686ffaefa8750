"""Preparing text, conversations and embeddings for model training.

One module per operation, each a function from DataFrames to a DataFrame:

* ``chat`` - a dialogue rendered once per participant, with loss masks.
* ``toxicity`` - sentence-level toxicity learned from document labels.
* ``packing`` - token sequences of power-of-two length, one document each.
* ``passages`` - passages that repeat across documents, removed.
* ``simhash`` - groups of near-identical documents by bit fingerprints.
* ``language`` - language by cross-parsing against labelled text.
* ``mixing`` - sources mixed to target weights over shuffled shards.
* ``neighbours`` - nearest vectors by vantage-point trees.
* ``vector_groups`` - groups of near-identical vectors.
* ``pseudonyms`` - personal numbers and dates permuted within their format.

``jobs`` runs each of them over a folder of tables.
"""
