"""Text and web-corpus operators that prepare training data for language models."""
