"""Text cleaning helpers and the domain and name keys used to match companies."""

from callsheet.functions.expressions import sql_literal

# All Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, (0x0020, 0x00A0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)

# Legal entity suffixes, which do not help identify a company.
LEGAL_FORMS = ("inc", "llc", "ltd", "gmbh", "corp")

# Marker that sales reps add to the name of a known duplicate CRM record.
DUPLICATE_MARKER = "(duplicate)"

# The scheme and "www." match possessively, so backtracking cannot accept "www.com" as a host.
_HOST_PATTERN = r"\A(?:[a-z]+://)?+(?:www\.)?+([^/?#.]*+\.[^/?#]*)"


def clean_text(text: str) -> str:
    """Trim leading and trailing Unicode spaces, returning null if the result is empty."""
    # Trimming a character set is slow, so skip it for already trimmed ASCII, the common case.
    is_ascii = f"length({text}) = octet_length({text})"
    is_clean = f"{text} >= '!' AND NOT endswith({text}, ' ') AND {is_ascii}"
    return f"IF({is_clean}, {text}, nullif(btrim({text}, {sql_literal(SPACE_SEPARATORS)}), ''))"


def domain_key(website: str) -> str:
    """Extract the lowercase host from a URL, returning null for placeholders such as `N/A`.

    `HTTPS://www.Acme.io/x?y=1` becomes `acme.io`. Ports and other subdomains are preserved.
    """
    return f"nullif(regexp_extract(lower({clean_text(website)}), {sql_literal(_HOST_PATTERN)}, 1), '')"


def company_name_key(name: str) -> str:
    """Normalize a name to lowercase ASCII words, without duplicate markers or a legal suffix.

    `Acme, Inc. (Duplicate)` becomes `acme`. A name with no such words produces an empty key,
    which matches nothing.
    """
    without_marker = (
        f"replace(lower({clean_text(name)}), {sql_literal(DUPLICATE_MARKER)}, '')"
    )
    words = f"array_join(regexp_extract_all({without_marker}, '[a-z0-9]+', 0), ' ')"
    legal_suffix_pattern = rf" (?:{'|'.join(LEGAL_FORMS)})\z"
    return f"regexp_replace({words}, {sql_literal(legal_suffix_pattern)}, '')"


def is_marked_duplicate(name: str) -> str:
    """Check whether a CRM record's name contains the duplicate marker, ignoring case."""
    return f"contains(lower({name}), {sql_literal(DUPLICATE_MARKER)})"


def ordered_string_agg(item: str, order_by: str, separator: str) -> str:
    """Concatenate a small group's non-null items in ascending `order_by` order; null if empty.

    Equivalent to `listagg ... WITHIN GROUP`, at a fraction of the cost per group.
    """
    sorted_entries = f"sort_array(collect_list(struct({order_by}, {item} AS item)))"
    return f"nullif(array_join({sorted_entries}.item, {sql_literal(separator)}), '')"


def repeat_with_separator(item: str, count: str, separator: str) -> str:
    """Repeat `item` `count` times (at least once), joined by `separator`."""
    return f"concat({item}, repeat(concat({sql_literal(separator)}, {item}), int({count} - 1)))"
