"""Sanitize valid JSON to fit the limits of Spark's parser.

The parser rejects an entire document for one oversized number, key or string, or for excessive
nesting. This module truncates or nulls only the offending value. Invalid JSON stays invalid.
"""

# Shorter input cannot exceed any of the parser's limits.
MIN_PARSER_LIMIT = 1000

MAX_DIGITS = 300
MAX_NAME_BYTES = 50_000
MAX_STRING_BYTES = 20_000_000
MAX_DEPTH = 100

# Matches a string (with its trailing colon if it is a key), a bracket, or the text between them.
_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"?(?:[ \t\r\n]*+:)?|[\[\]{}]|[^"\[\]{}]++'
_LONG_DIGITS_PATTERN = rf"(\d{{{MAX_DIGITS}}})\d+"
_VALID_STRING_PATTERN = r'\A"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_STRICT_PARSER_OPTIONS = f"""map('maxNestingDepth', '{2**31 - 1}',
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"""


def enforce_parser_limits(json_col: str) -> str:
    """Build SQL that strips oversized values from a JSON column; null if too short to have any."""
    tokens_sql = f"""transform(regexp_extract_all({json_col}, r'{_TOKEN_PATTERN}', 0), _token -> CASE
        WHEN NOT startswith(_token, '"') THEN regexp_replace(_token, r'{_LONG_DIGITS_PATTERN}', '$1')
        WHEN octet_length(_token) <= {MAX_NAME_BYTES} THEN _token
        WHEN _token NOT RLIKE r'{_VALID_STRING_PATTERN}' THEN _token
        WHEN endswith(_token, ':') THEN '"":'
        WHEN octet_length(_token) > {MAX_STRING_BYTES} THEN 'null'
        ELSE _token END)"""
    # Content about to be truncated must also be valid. `from_json` scans it without materializing.
    sentinel = f"xxhash64({json_col})"
    wrapped_sql = f"""concat('{{"skipped":', array_join(_tokens, ''), ',"seal":', {sentinel}, '}}')"""
    is_valid = f"from_json({wrapped_sql}, 'seal bigint', {_STRICT_PARSER_OPTIONS}).seal = {sentinel}"
    truncated_sql = f"transform(array({tokens_sql}), _tokens -> if({is_valid}, {_truncate_nesting('_tokens')}, NULL))"
    return (
        f"if(octet_length({json_col}) > {MIN_PARSER_LIMIT}, {truncated_sql}[0], NULL)"
    )


def _truncate_nesting(tokens: str) -> str:
    """Build SQL that concatenates tokens, replacing arrays and objects at `MAX_DEPTH` with null.

    A bracket's depth is derived from its rank among all brackets and its rank among the opening
    or closing ones.
    """
    is_bracket = f"{tokens}[_at] IN ('[', '{{', ']', '}}')"
    bracket_indices = f"filter(sequence(0, size({tokens}) - 1), _at -> {is_bracket})"
    opening = f"filter(_brackets, _b -> {tokens}[_b._at] IN ('[', '{{'))"
    closing = f"filter(_brackets, _b -> {tokens}[_b._at] IN (']', '}}'))"
    truncation_starts = (
        f"filter({opening}, (_b, _n) -> 2 * _n + 1 - _b._rank = {MAX_DEPTH})._at"
    )
    truncation_ends = (
        f"filter({closing}, (_b, _n) -> _b._rank - 2 * _n = {MAX_DEPTH})._at"
    )
    retained_segments = f"""zip_with(array_prepend({truncation_ends}, -1), array_append({truncation_starts}, size({tokens})),
        (_after, _before) -> array_join(slice({tokens}, _after + 2, _before - _after - 1), ''))"""
    brackets = f"transform({bracket_indices}, (_at, _rank) -> named_struct('_at', _at, '_rank', _rank))"
    return f"transform(array({brackets}), _brackets -> array_join({retained_segments}, 'null'))[0]"
