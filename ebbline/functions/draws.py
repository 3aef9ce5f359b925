"""Deterministic pseudorandom numbers derived from row keys rather than row order.

Values are reproducible across task retries, repartitioning and reruns.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbline.functions.columns import ColumnOrName, as_column

DEFAULT_SEED = 42

# Use 52 bits of the digest, which a double can represent exactly.
_HEX_DIGITS = 13


def uniform_draw(
    keys: Sequence[ColumnOrName], salt: str, seed: int = DEFAULT_SEED
) -> Column:
    """Return a uniform value in [0, 1), independent across different keys, salts or seeds.

    Keys are cast to strings and hashed with MD5, so numeric and string forms of an ID give the
    same value, and any SQL engine can reproduce it.
    """
    key_strings = [as_column(key).cast("string") for key in keys]
    digest = F.md5(F.concat_ws("|", F.lit(f"{seed}|{salt}"), *key_strings))
    return (
        F.conv(F.substring(digest, 1, _HEX_DIGITS), 16, 10).cast("bigint")
        / 16**_HEX_DIGITS
    )
