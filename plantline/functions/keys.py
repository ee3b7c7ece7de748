"""Message keys: producer text ``<unit>:<sample>`` as UTF-8 bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_text(key: Column) -> Column:
    return F.make_valid_utf8(key.cast("string"))


def unit_of(key: Column) -> Column:
    """Text of the key before its last ``':'``; null without a key or a colon."""
    text = key_text(key)
    return F.when(F.instr(text, ":") > 0, F.regexp_extract(text, r"(?s)^(.*):", 1))


def header_text(headers: Column, name: str) -> Column:
    """UTF-8 text of the value of the first header called ``name``."""
    first = F.get(F.filter(headers, lambda h: h["key"] == F.lit(name)), 0)
    return F.make_valid_utf8(first["value"].cast("string"))
