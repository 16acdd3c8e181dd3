"""Column expressions for text, markup, URLs, timestamps, JSON, sentiment labels and emotions."""
