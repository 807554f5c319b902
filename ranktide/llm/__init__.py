"""Operators for preparing language model training data from a web crawl.

- ``extraction``: main text extraction from web pages.
- ``filters``: quality and toxicity classifiers, and host-level filtering rules.
- ``dedup``: exact and near-duplicate detection.
- ``mixing``: sampling sources to match target proportions.
- ``tokens``: token counting, sequence packing and compressed token id storage.

Operators read only their documented columns, so extra input columns cannot cause name
collisions. Null text is always treated as an empty string, and empty input produces an empty result.
"""
