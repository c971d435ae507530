"""Prepare language model training data from crawled pages and documents.

Each module implements one operator as DataFrame transformations; ``queries`` applies them
to a directory of tables. The rest of the library does not depend on this package.
"""
