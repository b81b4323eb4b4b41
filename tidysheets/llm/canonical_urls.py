"""Spark SQL expression builders that canonicalize URL hosts and paths (RFC 3986, section 6)."""


def clean_url(url: str) -> str:
    """Trim outer spaces, remove tabs and line breaks, and replace backslashes with slashes."""
    return rf"translate(trim({url}), '\\\t\n\r', '/')"


def percent_decode(text: str) -> str:
    """Percent-decode once, as UTF-8. `/`, `?`, `#` and `%` stay encoded, as decoding them would change the meaning."""
    normalized = f"regexp_replace(replace({text}, '+', '%2B'), '%([23])f', '%$1F')"
    return f"url_decode(regexp_replace({normalized}, '%(?![0-9A-Fa-f]{{2}})|%(?=2F|3F|23|25)', '%25'))"


def extract_host(authority: str) -> str:
    """Strip the userinfo and port from a URL authority."""
    return f"regexp_replace(substring_index({authority}, '@', -1), ':[0-9]*$', '')"


def canonicalize_host(authority: str) -> str:
    """Return the percent-decoded, lowercase host without trailing dots. Punycode is not decoded."""
    return f"trim(TRAILING '.' FROM lower({percent_decode(extract_host(authority))}))"


def canonicalize_path(path: str) -> str:
    """Percent-decode a path and resolve `.` and `..` segments. An empty path becomes `/`.

    Segments are processed in reverse order, with each `..` skipping one segment.
    """
    segments = f"split(substr(regexp_replace({percent_decode(path)}, '/[.][.]?$', '$0/'), 2), '/')"
    next_state = """CASE
        WHEN segment = '.' THEN walk
        WHEN segment = '..' THEN struct(walk.skips + 1 AS skips, walk.rest AS rest)
        WHEN walk.skips > 0 THEN struct(walk.skips - 1 AS skips, walk.rest AS rest)
        ELSE struct(0 AS skips, concat('/', segment, walk.rest) AS rest)
    END"""
    initial_state = "struct(0 AS skips, '' AS rest)"
    return f"aggregate(reverse({segments}), {initial_state}, (walk, segment) -> {next_state}, walk -> walk.rest)"
