"""Training-data preparation: filters, deduplication, search, mixing and tokenising of text corpora."""
