"""LLM training data preparation: filtering, deduplication, redaction, tokenization and packing.

    quality           score document quality with an additive model
    jaccard_join      find all near-duplicate clusters with an exact similarity join
    substring_dedup   remove passages that appear in an earlier document
    secret_scan       detect and redact credentials
    pii               detect and redact personal data
    packing           pack fixed-length sequences
    fingerprints      compact MinHash sketches
    sentence_pieces   SentencePiece encoding and decoding
    token_files       Parquet storage for token ids
    warc              dictionary-compressed web archives
    neighbours        approximate nearest neighbour search
    lexical_search    exact document ranking for text queries
    collocations      mine collocations per language

Documents are rows with an integer `doc_id` and a `text`. The rest of the library does not depend
on this subpackage, which also needs `tokenizers`, `sentencepiece`, `zstandard` and `pyahocorasick`.
"""
