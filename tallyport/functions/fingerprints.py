"""Hash keys for comparing rows and long strings without shuffling their full content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import sha2, substring, unhex

FINGERPRINT = "_fingerprint"

_DIGEST_LENGTH = 64
_FINGERPRINT_BYTES = 24


def fingerprint(text: Column | str) -> Column:
    """Return the ``FINGERPRINT`` column: the SHA-256 hash of ``text``, truncated to 192 bits.

    Uploads are untrusted input, so the hash must be collision-resistant.
    """
    return substring(unhex(sha2(text, 256)), 1, _FINGERPRINT_BYTES).alias(FINGERPRINT)


def comparison_key(text_sql: str) -> str:
    """Build a SQL expression for a compact key that preserves string equality. Null input gives a null key.

    Strings shorter than a SHA-256 digest are used as is and all others are replaced by their
    digest, so a raw string never collides with the digest of another.
    """
    return f"if(octet_length({text_sql}) < {_DIGEST_LENGTH}, {text_sql}, sha2({text_sql}, 256))"
