"""Content keys: SHA-256 over a JSON rendering of a tuple of columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Nulls are written as JSON null rather than dropped, so (a, null) and
# (null, a) never render alike.
_JSON_OPTIONS = {"ignoreNullFields": "false"}


def content_hash(named: list[tuple[str, Column]]) -> Column:
    """64 lower-case hex digits of SHA-256 over the named values, in order."""
    body = F.to_json(F.struct(*[c.alias(n) for n, c in named]), _JSON_OPTIONS)
    return F.sha2(body, 256)
