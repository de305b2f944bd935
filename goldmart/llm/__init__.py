"""Preparation of training text at scale: cleaning, deduplication, mixing, sharding and tokenisation."""
