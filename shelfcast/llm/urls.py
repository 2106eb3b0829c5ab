"""Normalise equivalent URLs to a canonical form."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracking query parameters, which do not affect the page served.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_\w+|gclid|fbclid|msclkid)(=|$)"
_URL_PARTS_PATTERN = (
    r"^([A-Za-z][A-Za-z0-9+.-]*://)(?:[^/?#]*@)?([^/?#]*)([^?#]*)\??([^#]*)"
)
_DEFAULT_PORT_OR_TRAILING_DOT_PATTERN = (
    r"^(?:(http://.*?)\.?:80|(https://.*?)\.?:443)$|[.:]$"
)


def canonicalize_url(url: Column) -> Column:
    """Normalise a URL per RFC 3986, strip userinfo, fragment and tracking parameters, and sort the query.

    The scheme, subdomains, trailing slash and path case are preserved because servers distinguish them.
    Values without a scheme and host are only trimmed, and blank values become null.
    """
    url = F.trim(url)
    scheme, host, path, query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in range(1, 5)
    )
    origin = F.regexp_replace(
        F.lower(F.concat(scheme, host)), _DEFAULT_PORT_OR_TRAILING_DOT_PATTERN, "$1$2"
    )
    parameters = F.split(_normalize_percent_encoding(query), "&")
    parameters = F.filter(
        parameters,
        lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    canonical_url = F.concat_ws(
        "?",
        F.concat(origin, _remove_dot_segments(_normalize_percent_encoding(path))),
        query,
    )
    return F.when(url.rlike(_URL_PARTS_PATTERN), canonical_url).when(url != "", url)


def _normalize_percent_encoding(component: Column) -> Column:
    """Decode percent-encoded unreserved characters (letters, digits and -._~) and uppercase other escapes."""

    def normalize_escape(chunk: Column) -> Column:
        hex_digits = F.upper(F.substring(chunk, 2, 2))
        character = F.char(F.conv(hex_digits, 16, 10).cast("int"))
        escape = F.when(character.rlike(r"[\w.~-]"), character).otherwise(
            F.concat(F.lit("%"), hex_digits)
        )
        return F.when(
            chunk.rlike(r"^%\p{XDigit}{2}"), F.concat(escape, F.substr(chunk, F.lit(4)))
        ).otherwise(chunk)

    return F.array_join(F.transform(F.split(component, "(?=%)"), normalize_escape), "")


def _remove_dot_segments(path: Column) -> Column:
    def resolve_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.array_append(acc, segment))
        )

    segments = F.split(F.regexp_replace(path, r"(^|/\.\.?)$", "$1/"), "/")
    return F.array_join(
        F.aggregate(segments, F.array().cast("array<string>"), resolve_segment), "/"
    )
