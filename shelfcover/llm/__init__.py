"""Text corpus preparation for language model training.

The inventory library does not depend on this subpackage and works without it.
"""
