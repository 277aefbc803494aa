"""Preparation of text corpora for language-model training.

Operators over tables of documents and web pages: filtering by URL, language and
quality, extraction of main text, removal of boilerplate, near duplicates and
benchmark passages, licence detection, tokenisation, and shards in training order.
`jobs` applies each of them to a folder of Parquet tables.
"""
