"""Column functions for parsing, resolving and normalizing URLs."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"^(utm_\w+|gclid|fbclid|msclkid|mc_cid|mc_eid)(=|$)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``.
    """
    return lower_ascii(_extract_url_part(url, r"://([^/?#]*)"))


def extract_path(url: Column) -> Column:
    """Extract the path, excluding the query string and fragment.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def address_of(url: Column) -> Column:
    """Return a normalized key shared by equivalent URLs, or null if the URL has no host.

    The scheme, default port, fragment, tracking parameters and query parameter order are ignored.
    """
    host = F.regexp_replace(extract_host(url), r":(80|443)\z", "")
    return F.when(
        extract_host(url) != "", F.concat(host, _canonical_path_and_query(url))
    )


def to_surt_key(url: Column) -> Column:
    """Convert a URL to the SURT sort key used by web archives, e.g. ``com,example,blog)/a?x=1``.

    Pages from the same site sort together. A URL without a host is returned unchanged, and null
    becomes an empty string.
    """
    host = F.regexp_replace(extract_host(url), r"^(?:[^@]*@)?(?:www\.)?|:\d*\z", "")
    port = F.regexp_extract(extract_host(url), r":(?!80\z|443\z)\d+\z", 0)
    reversed_host = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    key = F.concat(
        reversed_host, port, F.lit(")"), lower_ascii(_canonical_path_and_query(url))
    )
    return F.when(extract_host(url) != "", key).otherwise(F.coalesce(url, F.lit("")))


def resolve_url(base: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base`` to an absolute URL, dropping the fragment."""
    origin, link_path = _extract_url_part(
        base, r"^([^/?#]*//[^/?#]*)"
    ), _extract_url_part(link, r"^([^?#]*)")
    base_dir = F.concat(
        F.lit("/"), _extract_url_part(extract_path(base), r"(?s)^/(.*/)")
    )
    path = (
        F.when(link_path == "", extract_path(base))
        .when(link.startswith("/"), link_path)
        .otherwise(F.concat(base_dir, link_path))
    )
    query_source = F.when(link.rlike(r"^(#|\z)"), base).otherwise(link)
    without_fragment = F.substring_index(link, "#", 1)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), without_fragment)
        .when(
            link.startswith("//"),
            F.concat(_extract_url_part(base, r"^([^/?#]*)//"), without_fragment),
        )
        .otherwise(
            F.concat(
                origin,
                _remove_dot_segments(path),
                _extract_url_part(query_source, r"^[^?#]*(\?[^#]*)"),
            )
        )
    )


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _canonical_path_and_query(url: Column) -> Column:
    """Return the path (``/`` if empty) followed by the sorted non-tracking query parameters."""
    params = F.split(_extract_url_part(url, r"://[^?#]*\?([^#]*)"), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN)
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(filtered_params), "&"), r"(?s)^(?=.)", "?"
    )
    return F.concat(F.regexp_replace(extract_path(url), r"^\z", "/"), query)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent_path = F.regexp_replace(acc, r"/[^/]*\z", "")
        child_path = F.concat(acc, F.lit("/"), segment)
        return (
            F.when(segment == "..", parent_path)
            .when(segment == ".", acc)
            .otherwise(child_path)
        )

    normalized_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    return F.aggregate(
        F.split(F.substr(normalized_path, F.lit(2)), "/"), F.lit(""), apply_segment
    )
