"""Words as every operator here counts them: runs of anything but space, tab and the other ASCII white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[ \t-\r]"


def word_list(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8; no words for null.  ``bytes.split`` knows ASCII white space only."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_array(text: Column) -> Column:
    """The same words as an array column; an empty array for null."""
    found = F.filter(F.split(text, f"{WHITE_SPACE}+"), lambda w: w != "")
    return F.coalesce(found, F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """The number of words, without building them: word starts are counted."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("bigint")
