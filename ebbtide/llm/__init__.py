"""Prepare text corpora for language model training.

Operators take and return DataFrames. A corpus is a table with an integer ``doc_id`` column and a
``text`` column; see ``ebbtide.llm.queries`` for an example of each operator.

================  ==============================================================================
``language``      identifies the language of words and documents
``toxicity``      detects toxic spans and scores documents
``exact_dedup``   groups exact duplicate texts, ignoring whitespace differences
``near_dedup``    groups near-duplicate texts by word shingle similarity
``repeats``       removes long repeated byte sequences
``mixing``        samples documents to match target domain, language and source weights
``reply_trees``   selects the best conversation branches, which ``chat`` renders as text
``pieces``        encodes and decodes with a SentencePiece model
``token_files``   stores token ids in Parquet files optimized for selective reads
``alignment``     aligns the tokens of two tokenizers and counts the linked id pairs
``sharding``      writes shuffled shards, each stratified to match the corpus mixture
``search``        runs maximum inner product search over vectors
``clustering``    clusters vectors around centroids
================  ==============================================================================
"""
