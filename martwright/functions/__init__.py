"""Column expressions: parsers, normalisers, keys, calendar and weather reductions."""
