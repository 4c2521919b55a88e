"""Text expressions: normalised devices and cells, person text fields, timestamp text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_device(dispositivo) -> Column:
    """Device brand compared case- and padding-insensitively: trimmed and lower-cased."""
    return F.lower(F.trim(_col(dispositivo)))


def geohash_cell(geohash, precision: int = 4) -> Column:
    """The location cell of a geohash: its first ``precision`` characters, trimmed and lower-cased."""
    return F.substring(F.lower(F.trim(_col(geohash))), 1, precision)


def person_text_columns(nome, id_col, suffix: str) -> dict[str, Column]:
    """Derived person text fields.

    * ``nome_sufixo``: the name with ``suffix`` appended (NULL name gives NULL);
    * ``primeiro_nome``: the trimmed name up to its first space;
    * ``ultima_letra``: the last character of the first name, NULL when empty;
    * ``telefone``: the last nine digits of the id, zero-padded to nine.
    """
    name = _col(nome)
    first = F.substring_index(F.trim(name), " ", 1)
    return {
        "nome_sufixo": F.concat(name, F.lit(suffix)),
        "primeiro_nome": first,
        "ultima_letra": F.when(F.length(first) > 0, F.substring(first, -1, 1)),
        "telefone": F.lpad(F.pmod(_col(id_col), F.lit(1_000_000_000)).cast("string"), 9, "0"),
    }


def timestamp_text(ts) -> Column:
    """'yyyy-MM-dd HH:mm:ss' plus '.' and the fraction without trailing zeros (none when zero)."""
    full = F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return F.regexp_replace(full, r"\.?0+$", "")


def regex_columns(text, pattern: str, names) -> list[Column]:
    """The capture groups of ``pattern`` in ``text`` as named text columns (empty when absent)."""
    t = _col(text)
    return [F.regexp_extract(t, pattern, i + 1).alias(name) for i, name in enumerate(names)]
