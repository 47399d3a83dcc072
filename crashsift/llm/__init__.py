"""Operators for preparing language-model training data, and ready-to-run jobs over them."""
