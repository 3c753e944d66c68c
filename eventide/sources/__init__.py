"""Readers, validating parsers and the wide-column cell store."""
