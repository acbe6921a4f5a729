"""Operators that prepare text for language model training. See README.md in this directory for details."""
