"""Column expressions for parsing URLs and matching them against manual allow and block rules."""

from collections.abc import Collection, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from credit_signals.functions.columns import ColumnOrName
from credit_signals.llm.text import lower_ascii, null_to_empty

# Common multi-label public suffixes. Pass the full Public Suffix List instead if it is available.
COMPOUND_SUFFIXES = (
    "ac.jp",
    "ac.uk",
    "blogspot.com",
    "co.in",
    "co.jp",
    "co.kr",
    "co.nz",
    "co.uk",
    "co.za",
    "com.ar",
    "com.au",
    "com.br",
    "com.cn",
    "com.mx",
    "com.tr",
    "edu.au",
    "github.io",
    "gov.au",
    "gov.uk",
    "net.au",
    "org.au",
    "org.uk",
)

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_USER_PORT_OR_ROOT_DOT = r"(?s)^.*@|\.?(:\d*)?\z"
_IP_ADDRESS = r"^(\d+(\.\d+){3}|\[.*\])\z"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return lower_ascii(regexp_extract(null_to_empty(url), _HOST_AND_PATH, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query string and fragment; empty if absent."""
    return regexp_extract(null_to_empty(url), _HOST_AND_PATH, 2)


def normalize_host(host: Column) -> Column:
    """Strip the user info, port and trailing dot from a host."""
    return regexp_replace(host, _USER_PORT_OR_ROOT_DOT, "")


def domain_and_suffix(
    hostname: Column, compound_suffixes: Collection[str]
) -> tuple[Column, Column]:
    """Return a hostname's registered domain and public suffix. An IP address is its own domain, with no suffix."""
    domain = substring_index(hostname, ".", -2)
    suffix = substring_index(hostname, ".", -1)
    for n_labels in sorted(
        {compound_suffix.count(".") + 1 for compound_suffix in compound_suffixes}
    ):
        candidate_suffix = substring_index(hostname, ".", -n_labels)
        is_known_suffix = candidate_suffix.isin(*compound_suffixes)
        domain = when(
            is_known_suffix, substring_index(hostname, ".", -n_labels - 1)
        ).otherwise(domain)
        suffix = when(is_known_suffix, candidate_suffix).otherwise(suffix)
    is_ip_address = hostname.rlike(_IP_ADDRESS)
    return when(is_ip_address, hostname).otherwise(domain), when(
        is_ip_address, ""
    ).otherwise(suffix)


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the ``rule`` (host and path) and ``verdict`` of the longest match, or null. Block rules win ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a verdict is allow or block, not {sorted(invalid_verdicts)}")
    match_exprs = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != "block",
                rule,
            ),
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )
