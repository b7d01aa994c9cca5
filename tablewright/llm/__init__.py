"""Prepare text corpora for training language models.

Filtering:      ``language_id``, ``url_filter``, ``katz``, ``decontamination``
Deduplication:  ``line_templates``, ``jaccard_join``, ``spot_signatures``, ``repeats``
Assembly:       ``mixing``, ``preferences``

``queries`` applies these modules to the tables in a data directory, and ``support`` contains shared utilities.
Nothing else in the library imports this package.
"""
