"""Text-corpus preparation: fingerprints, duplicate removal, quality and safety scans, tokenizing, mixing.

Every operator takes a DataFrame of documents and returns a DataFrame. ``queries`` holds one named
query per operator over a folder of tables. Nothing else in the library imports this package.
"""
