"""DataFrame operators: parsing, words, routing, keyed state, windows, lateness, alerts."""
