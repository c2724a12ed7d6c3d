"""Jobs that turn a text corpus into training data: cleaning, deduplication, search, tokens and packing."""
