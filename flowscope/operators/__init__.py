"""DataFrame operators: totals, answers, ordinals, windows, samples and summaries."""
