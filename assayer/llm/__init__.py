"""Operators that prepare LLM training data from a web crawl. Nothing else in the library depends on them."""
