"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenization."""
