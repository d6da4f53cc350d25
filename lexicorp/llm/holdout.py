"""Which rows a model may learn from: a fixed share of ids, chosen by checksum, is held out for measuring it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_remainder(doc_id: Column, parts: int) -> Column:
    """CRC-32 of the id written as text, modulo ``parts``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts
