"""Text corpus preparation for language model training: filtering, deduplication, mixing and packaging.

Unless documented otherwise, an operator returns every input row once, with its result columns added. An
input column with the same name as a result column is replaced; all other columns pass through unchanged.
"""
