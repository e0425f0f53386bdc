"""Preparation of language-model training text: filters, de-duplication, tokens.

Every operator takes and returns DataFrames and works on whole tables.  Models
are fitted on bounded samples and shipped to the executors; everything whose
size follows the data stays in shuffles and shared files.
"""
