"""Parsers of landed payloads.  Each takes a DataFrame of raw rows (one per
polled document or text line) and returns typed-as-text bronze rows, so one
job parses any number of documents on the executors."""
