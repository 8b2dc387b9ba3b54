"""Country standardization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronage.config import COUNTRY_ALIASES
from patronage.functions.text import ColumnOrName, _col


def alias_map(aliases: dict[str, tuple[str, ...]] | None = None) -> Column:
    """A literal map from spelling to code; Catalyst folds it to a constant."""
    aliases = COUNTRY_ALIASES if aliases is None else aliases
    pairs: list[Column] = []
    for code, spellings in aliases.items():
        for spelling in spellings:
            pairs.extend([F.lit(spelling), F.lit(code)])
    return F.create_map(*pairs)


def standardize_country(c: ColumnOrName, aliases: dict[str, tuple[str, ...]] | None = None) -> Column:
    """Map a country spelling to its short code.

    The value is trimmed of U+0020 and lower-cased, then looked up among the
    aliases; an unknown value becomes its trimmed, upper-cased text, NULL stays
    NULL and an empty or blank value becomes ''.
    """
    raw = _col(c)
    return F.coalesce(
        F.try_element_at(alias_map(aliases), F.lower(F.trim(raw))),
        F.upper(F.trim(raw)),
    )
