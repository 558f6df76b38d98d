"""Row fingerprints for duplicate detection."""

from __future__ import annotations

from collections.abc import Sequence

from gridlake.functions.expressions import quoted, quoted_list


def row_fingerprint(columns: Sequence[str]) -> dict[str, str]:
    """Return two named SQL expressions that together form a 128-bit hash of the columns.

    The probability of any collision among a trillion distinct rows is about 1e-15.
    Spark's hash skips nulls, so a null mask is hashed as well.
    """
    null_flags = ", ".join(f"{quoted(name)} IS NULL" for name in columns)
    hash_args = f"struct({quoted_list(columns)}), array({null_flags})"
    return {f"_fingerprint_{seed}": f"xxhash64({seed}, {hash_args})" for seed in (1, 2)}
