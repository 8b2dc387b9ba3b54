"""Run configuration: the clock, the business rules and the environment.

The clock is read once per run and passed to every stage as literals, so all
tables of one run agree on "today" and a rerun with the same clock gives the
same tables. Business rules are parameters whose defaults are the rules the
pipeline has always applied, including its lenient email check.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RunClock:
    """Today's date (``as_of``) and the run instant (``run_ts``).

    ``run_ts`` is a wall-clock timestamp interpreted in the session time zone,
    which is how Spark's ``current_timestamp()`` is shown.
    """

    as_of: dt.date
    run_ts: dt.datetime

    @classmethod
    def now(cls, spark: SparkSession) -> "RunClock":
        """The present in the session's time zone."""
        text = spark.range(1).select(F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss")).first()[0]
        ts = dt.datetime.fromisoformat(text)
        return cls(ts.date(), ts)

    @classmethod
    def at(cls, as_of: str | dt.date, run_ts: str | dt.datetime | None = None) -> "RunClock":
        if isinstance(as_of, str):
            as_of = dt.date.fromisoformat(as_of)
        if run_ts is None:
            run_ts = dt.datetime.combine(as_of, dt.time(12, 0))
        elif isinstance(run_ts, str):
            run_ts = dt.datetime.fromisoformat(run_ts)
        return cls(as_of, run_ts)

    def as_of_col(self) -> Column:
        return F.lit(self.as_of.isoformat()).cast("date")

    def run_ts_col(self) -> Column:
        return F.lit(self.run_ts.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")

    def with_as_of(self, as_of: dt.date) -> "RunClock":
        return replace(self, as_of=as_of)


# The clock the bundled raw dumps were cut at: reports over them are stated as
# of this day, and the audit instant is noon of it.
DUMP_CLOCK = RunClock(dt.date(2026, 6, 30), dt.datetime(2026, 6, 30, 12, 0, 0))


# Email check applied by silver cleaning to the raw, untrimmed value. The '.'
# is a wildcard, not a literal dot, so dotless hosts such as 'a@localhost'
# pass; this is the long-standing behaviour of the pipeline.
LENIENT_EMAIL_PATTERN = r"^[^@]+@[^@]+.[^@]+$"
# Opt-in stricter check that requires a literal dot after the '@'.
STRICT_EMAIL_PATTERN = r"^[^@]+@[^@]+\.[^@]+$"

# Country spellings (trimmed, lower-cased) and the short code each maps to.
# Values not listed fall back to their trimmed, upper-cased text.
COUNTRY_ALIASES: dict[str, tuple[str, ...]] = {
    "US": ("united states", "usa", "u.s.a.", "u.s.", "us"),
    "UK": ("united kingdom", "uk", "great britain"),
    "CA": ("canada", "ca"),
    "AU": ("australia", "au"),
    "DE": ("germany", "de", "deutschland"),
    "FR": ("france", "fr"),
    "IN": ("india", "in"),
    "JP": ("japan", "jp"),
    "BR": ("brazil", "br"),
    "CN": ("china", "cn"),
    "SG": ("singapore", "sg"),
}

# Recency bands in days since the last order: up to ACTIVE_DAYS is 'Active',
# up to CHURNED_DAYS is 'Churned', anything older or no order is 'Inactive'.
ACTIVE_DAYS = 90
CHURNED_DAYS = 365

# Constant written to silver customers' source_system column.
SOURCE_SYSTEM = "bronze"


@dataclass(frozen=True)
class CleaningRules:
    """Rules of silver cleaning and gold segmentation."""

    email_pattern: str = LENIENT_EMAIL_PATTERN
    country_aliases: dict[str, tuple[str, ...]] = field(default_factory=lambda: dict(COUNTRY_ALIASES))
    active_days: int = ACTIVE_DAYS
    churned_days: int = CHURNED_DAYS
    source_system: str = SOURCE_SYSTEM

    @classmethod
    def strict(cls) -> "CleaningRules":
        return cls(email_pattern=STRICT_EMAIL_PATTERN)


@dataclass(frozen=True)
class Environment:
    """Names and roots of one environment's three zones.

    Database names carry the environment name, and every zone lives under the
    environment's own root, so two environments never share a database or a
    folder. Names are kept in lower case, as the catalog does not tell cases
    apart, and hold only letters, digits and underscores, as it allows no others.
    """

    name: str
    root: str
    prefix: str = "customer_analytics"

    def __post_init__(self) -> None:
        object.__setattr__(self, "name", self.name.lower())
        if not re.fullmatch("[a-z0-9_]+", self.name):
            raise ValueError(f"environment name {self.name!r}: use letters, digits and underscores")

    def database(self, zone: str) -> str:
        return f"{self.prefix}_{zone}_{self.name}".lower()

    def zone_root(self, zone: str) -> str:
        return f"{self.root.rstrip('/')}/{self.name}/{zone}"
