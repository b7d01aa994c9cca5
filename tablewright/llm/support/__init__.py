"""Building blocks for the corpus operators.

Input preparation:     ``documents``
Per-token statistics:  ``parcels``, ``sharded``
Similarity joins:      ``set_join`` runs ``prefixes``, ``tiles`` and ``components``; each tile uses ``signature_tree``
Repeated substrings:   ``passages`` builds the shards; each shard uses ``suffix_array``
Task-local utilities:  ``arrays``, ``hashing``
"""
