"""SQL expression builders for validating and splitting raw CSV text."""

import re

from fairweather.functions.expressions import literal

# A Unicode noncharacter, which ``from_csv`` treats as the end of a record.
INVALID_CHAR_MARKER = "\uffff"

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_SINGLE_LINE_QUOTED_CONTENT_PATTERN = r'[^"\n]*+(?:""[^"\n]*+)*+'


def strip_trailing_char(text: str, character: str) -> str:
    """Strip one trailing ASCII character if present. Operates on bytes, so invalid encoding is preserved."""
    return f"IF(endswith({text}, '{character}'), string(left(binary({text}), octet_length({text}) - 1)), {text})"


def has_valid_encoding(text: str) -> str:
    return f"(is_valid_utf8({text}) AND NOT contains({text}, {literal(INVALID_CHAR_MARKER)}))"


class CsvGrammar:
    """Grammar for records of ``width`` fields, each fully quoted with inner quotes doubled, or with no leading quote.

    All patterns are possessive to avoid backtracking, so match time grows with input length but stack usage does not.
    """

    def __init__(self, sep: str, width: int = 0) -> None:
        if len(sep) != 1 or not sep.isascii() or sep in '"\r\n':
            raise ValueError(
                f"The separator must be one ASCII character other than a quote or line end, not {sep!r}"
            )
        self.width = width
        self._sep = re.escape(sep)
        self._ended_field = self._field(_QUOTED_CONTENT_PATTERN) + self._sep

    def is_record(self, text: str) -> str:
        return _matches(text, rf"\A{self._record(_QUOTED_CONTENT_PATTERN)}\z")

    def header(self, text: str, line_breaks: bool) -> str:
        """Extract a file's text through its first record of any width, falling back to its first non-empty line."""
        field_pattern = self._field(
            _QUOTED_CONTENT_PATTERN
            if line_breaks
            else _SINGLE_LINE_QUOTED_CONTENT_PATTERN
        )
        pattern = rf"\A(?:\r?\n)*+(?:(?:{field_pattern}{self._sep})*+{field_pattern}(?=\r?(?:\n|\z))|[^\n]*+)"
        return f"regexp_extract({text}, {literal(pattern)}, 0)"

    def can_close(self, line: str) -> str:
        """Check whether the line could close a quoted field opened on an earlier line."""
        pattern = rf'\A{_QUOTED_CONTENT_PATTERN}"(?:{self._sep}|\r?\z)'
        return f"""(contains({line}, '"') AND {_matches(line, pattern)})"""

    def width_if_in_doubt(self, line: str) -> str:
        """Return the field count if the line could be entirely inside a quoted field, 0 if it could close one, else null."""
        is_inside = _matches(line, rf"\A{_QUOTED_CONTENT_PATTERN}\z")
        field_count = f"coalesce(({self.ending(line)}).field + 1, 0)"
        return f"CASE WHEN {is_inside} THEN {field_count} WHEN {self.can_close(line)} THEN 0 END"

    def swallows_a_record(self, text: str) -> str:
        """Check whether a quoted field contains a complete line that is itself a valid record."""
        pattern = rf"\n(?={_SINGLE_LINE_QUOTED_CONTENT_PATTERN}\n)(?!\r?\n){self._record(_SINGLE_LINE_QUOTED_CONTENT_PATTERN)}\r?\n"
        return rf"(contains({text}, '\n') AND {_matches(text, pattern)})"

    def ending(self, text: str) -> str:
        """Return the zero-based index of the last ``field`` and whether its quote is ``open``, or null for invalid quoting."""
        is_open = _matches(
            text, rf'\A(?:{self._ended_field})*+"{_QUOTED_CONTENT_PATTERN}\z'
        )
        field_index = f"regexp_count({text}, {literal(rf'\G{self._ended_field}')})"
        return f"""CASE WHEN {is_open} THEN named_struct('field', {field_index}, 'open', true)
                        WHEN {self._is_well_quoted(text)} THEN named_struct('field', {field_index}, 'open', false) END"""

    def damage(self, text: str, is_record: str) -> str:
        """Return the reason the text is malformed, or null if valid. Without a header (zero width), nothing is valid."""
        if not self.width:
            return "'bad_header'"
        return f"""CASE WHEN NOT {has_valid_encoding(text)} THEN 'bad_encoding'
                        WHEN {is_record} THEN NULL
                        WHEN {self._is_well_quoted(text)} THEN 'wrong_field_count'
                        ELSE 'bad_quoting' END"""

    def pieces(self, text: str, line_breaks: bool) -> str:
        """Split the text after its first line, left to right, into records and lines that do not start a record.

        Only the latter keep their line feed. Invalid UTF-8 is matched as Latin-1, which preserves every byte.
        """
        record_pattern = self._record(
            _QUOTED_CONTENT_PATTERN
            if line_breaks
            else _SINGLE_LINE_QUOTED_CONTENT_PATTERN
        )
        pattern = literal(rf"(?<=\n)(?:{record_pattern}(?=\r?\n)|[^\n]*+\n)")
        terminated_text = rf"IF(endswith({text}, '\n'), {text}, concat({text}, '\n'))"
        latin1_matches = f"regexp_extract_all(decode(binary({terminated_text}), 'ISO-8859-1'), {pattern}, 0)"
        restored_matches = (
            f"transform({latin1_matches}, piece -> string(encode(piece, 'ISO-8859-1')))"
        )
        return f"IF(is_valid_utf8({text}), regexp_extract_all({terminated_text}, {pattern}, 0), {restored_matches})"

    def _is_well_quoted(self, text: str) -> str:
        return _matches(
            text,
            rf"\A(?:{self._ended_field})*+{self._field(_QUOTED_CONTENT_PATTERN)}\r?\z",
        )

    def _record(self, quoted_pattern: str) -> str:
        field_pattern = self._field(quoted_pattern)
        return (
            f"(?:{field_pattern}{self._sep}){{{self.width - 1}}}+{field_pattern}"
            if self.width
            else "(?!)"
        )

    def _field(self, quoted_pattern: str) -> str:
        return rf'(?:"{quoted_pattern}"|(?!")[^{self._sep}\n]*+)'


def _matches(text: str, pattern: str) -> str:
    return f"{text} RLIKE {literal(pattern)}"
