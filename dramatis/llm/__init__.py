"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents, pages, conversations or vectors:
``warc`` (archives without repeated payloads), ``simhash`` (near-duplicate texts), ``pii``
(personal data), ``bpe`` (exact tokens of whole texts), ``chat`` (logged conversations),
``packing`` (training sequences), ``vectors`` (near-duplicate embeddings), ``language``,
``fertility`` (quality rules), ``sharding`` (a uniform shuffle into shards), ``search`` (documents
ranked for search items), ``whitening`` (whitened components of embeddings) and ``weighted``
(fingerprints that estimate the overlap of texts). ``jobs`` applies them to a folder of tables. Nothing outside this package imports it.
"""
