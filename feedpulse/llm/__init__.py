"""Operators for preparing language-model training text: duplicates, benchmark
leaks, personal data, languages, licences, web filters, tokens and nearest
neighbours.  Nothing else in the library imports this subpackage."""
