"""Expressions for parsing CSV text stored in a column."""

from callsheet.functions.expressions import sql_literal

# A field is either fully quoted, with embedded quotes doubled, or contains no quotes. The
# quantifiers are possessive, so a field of any length matches without backtracking.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_WELL_QUOTED_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_LINE_END = r"\r?\n"


def split_lines(text: str) -> str:
    """Strip the byte-order mark and split on line endings, giving at least one (possibly empty) line."""
    without_bom = (
        f"regexp_replace(coalesce({text}, ''), {sql_literal(_BYTE_ORDER_MARK)}, '')"
    )
    return f"split({without_bom}, {sql_literal(_LINE_END)})"


def parse_fields(line: str) -> str:
    """Parse a CSV line into unquoted fields, returning null if its quoting is malformed."""
    raw_fields = f"regexp_extract_all({line} || ',', {sql_literal(f'({_FIELD}),')}, 1)"
    unescaped = """replace(substr(raw, 2, length(raw) - 2), '""', '"')"""
    unquoted = f"""transform({raw_fields}, raw -> IF(startswith(raw, '"'), {unescaped}, raw))"""
    return f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',')
        WHEN {line} RLIKE {sql_literal(_WELL_QUOTED_LINE)} THEN {unquoted}
    END"""
