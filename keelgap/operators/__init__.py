"""DataFrame-to-DataFrame operators.

``sequencing``, ``relay``, ``spans``, ``grid``, ``pairing``, ``lookups`` and ``components`` are
general-purpose building blocks that handle data skew. The other modules use them to implement the
maritime business rules.
"""
