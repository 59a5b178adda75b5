"""Operators for preparing language-model training text, each a Spark job over whole tables.

* ``quotes``       link quoted passages of messages to their originals and order the replies
* ``separators``   document boundaries and token counts of flat, unindexed token files
* ``host_paths``   main text of web pages by the container path their host agrees on
* ``phrase_index`` positional inverted index with exact phrase and proximity search
* ``segments``     toxicity by maximum-scoring segments of token log-odds
* ``cascade``      quality rules ordered by rejection per cost and evaluated until one rejects
* ``warc``         WARC archives compressed record by record with an embedded dictionary
* ``packing``      token sequences filled by best-two-fit
* ``simhash``      near-duplicate documents by SimHash fingerprints and vantage-point shards
* ``repeats``      removal of word windows that occur more than once in the corpus
* ``periods``      stretches of text that repeat themselves, cut to their first period
* ``top_vectors``  exact nearest vectors by inner product, with MaxScore pruning
* ``turn_repair``  cheapest edits that give conversations a well-formed order of roles

``jobs`` runs them over a folder of tables.
"""
