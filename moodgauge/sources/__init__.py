"""Readers and decoders for the service's inputs: tables, CSV corpora, topic messages."""
