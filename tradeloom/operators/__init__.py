"""DataFrame-to-DataFrame operators.

``joins``, ``ordered``, ``components`` and ``pairs`` are skew-resistant building blocks that spread hot keys
across tasks. The other modules implement the business rules.
"""
