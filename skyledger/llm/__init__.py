"""Text corpus preparation for language model training: cleaning, deduplication, mixing and tokenization."""
