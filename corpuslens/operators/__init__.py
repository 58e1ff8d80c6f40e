"""DataFrame-to-DataFrame transformations: corpus rules, tokens, counts, ranking, TF-IDF, messages, sketches."""
