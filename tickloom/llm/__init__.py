"""Text corpus preparation for language-model training: filtering, deduplication, search and token output."""
