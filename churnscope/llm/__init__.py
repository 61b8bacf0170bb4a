"""Preparation of text corpora for training language models.

Each module holds one operator, ``DataFrame -> DataFrame``, and the job that
applies it to the tables of a folder:

* ``token_counts``    - tokens per text under a byte-level BPE vocabulary
* ``sharding``        - shards of equal row count that all match the source mixture
* ``secrets``         - credentials in texts, also below URL, Unicode, base64 and compressed layers
* ``quality_rules``   - learned, readable keep/drop rules over text statistics
* ``toxicity``        - weighted lexicon score
* ``mixing``          - repeat or thin out sources to target word shares
* ``jaccard``         - groups of near-duplicate texts by word-shingle overlap
* ``sentencepiece``   - encode and decode with a SentencePiece model
* ``exact_dedup``     - persistent digest index of texts seen so far
* ``url_rules``       - allow/block rules and learned path templates for addresses
"""
