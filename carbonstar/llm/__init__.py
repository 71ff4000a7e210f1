"""Text operators for preparing training corpora.

Each module holds one operator and the report that applies it to a folder of
tables. Null texts count as empty everywhere.
"""
