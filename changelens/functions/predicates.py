"""Row predicates over parsed change events."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Event type that the counting job has always left out, compared exactly.
DEFAULT_EXCLUDED_TYPES = ("142",)


def not_bot(bot: str = "bot") -> Column:
    """True only for bot == false: a null or missing flag is not human."""
    return F.col(bot) == F.lit(False)


def kept_type(type_col: str = "type", excluded: Iterable[str] = DEFAULT_EXCLUDED_TYPES) -> Column:
    """True for a non-null type outside the excluded list (exact strings)."""
    return F.col(type_col).isNotNull() & ~F.col(type_col).isin(list(excluded))


def is_human(bot: str = "bot", type_col: str = "type", excluded: Iterable[str] = DEFAULT_EXCLUDED_TYPES) -> Column:
    """The counting job's filter: bot is false and the type is kept."""
    return not_bot(bot) & kept_type(type_col, excluded)


# A whole-string IPv4 address: four dot-separated decimal numbers 0-255.
_IPV4 = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}"
# IPv6 in standard text form: eight hex groups, or fewer around one '::'.
_H = "[0-9A-Fa-f]{1,4}"
_IPV6 = (
    "("
    f"({_H}:){{7}}{_H}"
    f"|({_H}:){{1,7}}:"
    f"|({_H}:){{1,6}}:{_H}"
    f"|({_H}:){{1,5}}(:{_H}){{1,2}}"
    f"|({_H}:){{1,4}}(:{_H}){{1,3}}"
    f"|({_H}:){{1,3}}(:{_H}){{1,4}}"
    f"|({_H}:){{1,2}}(:{_H}){{1,5}}"
    f"|{_H}:(:{_H}){{1,6}}"
    f"|:((:{_H}){{1,7}}|:)"
    ")"
)
IP_ADDRESS_PATTERN = rf"^({_IPV4}|{_IPV6})\z"


def is_ip_address(user: str = "user") -> Column:
    """True when the whole user string is an IPv4 or IPv6 address (unregistered user)."""
    return F.col(user).rlike(IP_ADDRESS_PATTERN)


def strip_space(col: str) -> Column:
    """The string without leading and trailing (Unicode) white space."""
    return F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "")


def is_bot_name(user: str = "user") -> Column:
    """True when the user name, without surrounding white space and lower-cased, ends with 'bot'."""
    return F.lower(strip_space(user)).endswith("bot")


def exclude_bots(df: DataFrame, bot: str = "bot") -> DataFrame:
    """Keep rows whose bot flag is false; a null or unparsable flag is dropped."""
    return df.where(F.col(bot).cast("string").try_cast("boolean") == F.lit(False))


def exclude_types(df: DataFrame, type_col: str = "type", excluded: Iterable[str] = DEFAULT_EXCLUDED_TYPES) -> DataFrame:
    """Drop rows of the excluded types (exact text), and rows without a type."""
    return df.where(kept_type(type_col, excluded))
