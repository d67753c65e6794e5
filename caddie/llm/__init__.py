"""Text and vector operators for preparing training corpora: archives, language and
quality filters, deduplication, tokenisation, packing, sharding and exact search."""
