"""DataFrame operators: records, words, counter-table reads, sketches and joins."""
