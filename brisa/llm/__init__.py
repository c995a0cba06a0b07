"""Preparation of training text: near-duplicates, language-model scores, mixing, sharding, packing, quality, toxicity."""
