"""Operators for preparing text corpora: search, packing, token files, quality, de-duplication, secrets, archives."""
