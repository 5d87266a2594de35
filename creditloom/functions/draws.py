"""Deterministic pseudo-random values derived by hashing a row's key.

Unlike ``rand()``, they do not depend on row order or partitioning, so task retries on
another executor and job reruns produce the same values.
"""

from creditloom.functions.sql import text_literal

SEED = 42


def random_int64(key: str, salt: str, seed: int = SEED) -> str:
    """Return a uniformly distributed 64-bit integer. Different salts give independent values."""
    return f"xxhash64({int(seed)}L, {text_literal(salt)}, {key})"


def bits_to_uniform(bits: str) -> str:
    """Convert random bits to a uniformly distributed double in [0, 1)."""
    return f"(shiftrightunsigned({bits}, 11) / {2**53}D)"
