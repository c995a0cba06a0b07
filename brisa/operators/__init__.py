"""Reusable DataFrame operators: deduplication, checked joins, cleaning, counting, top-k, day runs, curves,
metrics, grouped naive Bayes, model wrappers, splits and sketches."""
