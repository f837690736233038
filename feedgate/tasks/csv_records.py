r"""Find record boundaries in a byte range of a CSV file whose quoted values may contain line breaks.

The only state carried between lines is whether a line starts inside or outside a quoted value. Each range can
therefore be scanned independently to compute its end state for both possible start states. Chaining the scan
results gives every range its actual start state, which determines which of its lines start records.

Quote handling matches Spark's parser: only a quote at the start of a field opens a value, ``\`` escapes the next
character in it, and text after the closing quote extends to the next separator. Fields are not parsed here.
Two kinds of malformed input end a record here where Spark's parser may continue: a bare line feed outside quotes
in a file with other line endings, and a field in which a backslash follows a closing quote more than once.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedgate.tasks import stores

BLOCK_BYTES = 4 << 20
# The Unicode noncharacter that ``from_csv`` uses as its line separator.
PARSER_LINE_END = "\uffff"

_PEEK_BYTES = 1 << 16
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# A file's line ending is detected from its first line break. A bare line feed ends a line in any file.
_FIRST_LINE_END_PATTERN = rb"\r\n?|\n\r?"
_LINE_END_PATTERNS = {
    b"\n": rb"\n",
    b"\r\n": rb"\n",
    b"\r": rb"[\r\n]",
    b"\n\r": rb"\n\r?",
}


class CsvLayout(NamedTuple):
    """An ASCII ``separator`` and a ``line_end``, which is detected per file if None."""

    separator: str = ","
    line_end: bytes | None = None


class RangeScanResult(NamedTuple):
    """Whether a range ends inside quotes for each start state (unquoted, quoted), and the number of lines counted."""

    ends_quoted: tuple[bool, bool]
    n_lines: int


class RecordBlock(NamedTuple):
    """A batch of raw records, including line endings, and the line offset of each within the range."""

    texts: pa.LargeBinaryArray
    lines_before: np.ndarray


def scan_range(
    uri: str, start: int, end: int, layout: CsvLayout, count_lines: bool = True
) -> RangeScanResult:
    """Scan the range backwards until both start states give the same end state. Most lines with quotes cause this.

    If ``count_lines`` is false, the rest is not read and lines are counted only up to the file's first record.
    """
    ends_quoted, scan_end, step = (False, True), end, _PEEK_BYTES
    with _Lines(uri, layout) as file:
        while scan_end > start and ends_quoted[0] != ends_quoted[1]:
            states = (False, True)
            for block in file.blocks(
                max(start, scan_end - step), scan_end, BLOCK_BYTES
            ):
                quoting = _Quoting(block, layout.separator)
                states = [bool(quoting.after_each_line(state)[-1]) for state in states]
            ends_quoted = tuple(ends_quoted[state] for state in states)
            scan_end, step = scan_end - step, min(4 * step, BLOCK_BYTES)
        count_end = end if count_lines else min(end, file.first_filled_offset() + 1)
        n_lines = sum(
            block.count(b"\n") for block in file.blocks(start, count_end, BLOCK_BYTES)
        )
    return RangeScanResult(ends_quoted, n_lines)


def read_records(
    uri: str,
    start: int,
    end: int,
    layout: CsvLayout,
    starts_quoted: bool,
    block_bytes: int = BLOCK_BYTES,
) -> Iterator[RecordBlock]:
    """Yield the records that start in the range, skipping empty lines. The last one may extend past ``end``."""
    # Track the incomplete record: its chunks so far (empty if it belongs to an earlier range) and its first line.
    is_quoted = starts_quoted
    pending = []
    pending_line = 0
    n_lines = 0
    with _Lines(uri, layout) as file:
        for block in file.blocks(start, end, block_bytes):
            quoting = _Quoting(block, layout.separator)
            # A line starts a record if the previous line ends outside quotes.
            start_indices = np.flatnonzero(
                ~np.append(is_quoted, quoting.after_each_line(is_quoted))
            )
            offsets, first_lines = (
                np.append(0, quoting.line_ends)[start_indices],
                n_lines + start_indices,
            )
            n_lines += len(quoting.line_ends)
            if not len(offsets):
                pending += [block] if pending else []
                continue
            if pending:
                yield _build_single_record_block(
                    [*pending, block[: offsets[0]]], pending_line
                )
            texts, non_empty = (
                _to_binary_array(block, np.minimum(offsets, len(block))),
                np.diff(offsets) > 1,
            )
            yield RecordBlock(
                texts if non_empty.all() else texts.filter(non_empty),
                first_lines[:-1][non_empty],
            )
            is_quoted = offsets[-1] < len(block)
            pending, pending_line = (
                [block[offsets[-1] :]] if is_quoted else []
            ), first_lines[-1]
        if pending:
            yield _build_single_record_block(
                [*pending, *_read_until_record_end(file, end, layout.separator)],
                pending_line,
            )


def read_first_record(
    uri: str, size: int, layout: CsvLayout
) -> tuple[bytes, int] | None:
    """Return the file's first record and the number of lines before it, or None if there are no records."""
    for texts, lines_before in read_records(uri, 0, size, layout, False, _PEEK_BYTES):
        if len(texts):
            return texts[0].as_py(), int(lines_before[0])
    return None


def mask_line_ends(
    texts: pa.LargeBinaryArray, placeholder: str
) -> tuple[pa.BinaryArray, pa.BooleanArray]:
    """Replace any existing ``PARSER_LINE_END`` with ``placeholder``, then each line feed with ``PARSER_LINE_END``.

    Return the masked records and a boolean array that flags those whose values may need unmasking.
    """
    has_parser_line_end = PARSER_LINE_END.encode() in texts.buffers()[2].to_pybytes()
    if has_parser_line_end:
        texts = pc.replace_substring(texts, PARSER_LINE_END, placeholder)
    masked = pc.replace_substring(texts, "\n", PARSER_LINE_END).cast(pa.binary())
    added_bytes = (
        pc.binary_length(masked).to_numpy() - pc.binary_length(texts).to_numpy()
    )
    has_inner_line_end = added_bytes > len(PARSER_LINE_END.encode()) - 1
    # Always flag the last record: the file's final line ending is part of a value if a quote is unclosed.
    has_inner_line_end[-1:] = True
    return masked, pa.array(has_inner_line_end | has_parser_line_end)


class _Lines:
    """Line-aligned file reader. A range spans from after its first line ending through the first one beyond it."""

    def __init__(self, uri: str, layout: CsvLayout):
        file_system, path = stores.resolve_uri(uri)
        self._file = file_system.open_input_file(path)
        self.size = self._file.size()
        self._line_end = (
            layout.line_end
            or self._find(_FIRST_LINE_END_PATTERN, 0, min(self.size, 1 << 20))[1]
            or b"\n"
        )

    def __enter__(self) -> "_Lines":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def first_filled_offset(self) -> int:
        """Return an offset at or just after the start of the first non-empty line."""
        return self._find(rb"[^\r\n]", len(_BYTE_ORDER_MARK), self.size)[0]

    def blocks(self, start: int, end: int, block_bytes: int) -> Iterator[bytes]:
        """Yield the range in blocks of complete lines, with line endings normalized to line feeds."""
        pattern = _LINE_END_PATTERNS[self._line_end]
        position = 0
        line_end = b""
        if start:
            position, line_end = self._find(pattern, start, end)
        while position < end:
            offset = position + len(line_end)
            position, line_end = self._find(
                pattern, max(offset, min(offset + block_bytes, end)), self.size
            )
            block = self._file.read_at(position + len(line_end) - offset, offset)
            if self._line_end != b"\n":
                block = block.replace(self._line_end, b"\n")
            if block := block if offset else block.removeprefix(_BYTE_ORDER_MARK):
                yield block

    def _find(self, pattern: bytes, start: int, end: int) -> tuple[int, bytes]:
        """Return the offset and text of the first match (up to two bytes) starting before ``end``, or ``end, b""``."""
        for offset in range(start, end, _PEEK_BYTES):
            length = min(_PEEK_BYTES, end - offset)
            if (
                match := re.search(pattern, self._file.read_at(length + 1, offset))
            ) and match.start() < length:
                return offset + match.start(), match[0]
        return end, b""


class _Quoting:
    """Quote state transitions for a block. Each line preserves the state, toggles it or resets it to a fixed value."""

    def __init__(self, block: bytes, separator: str):
        text = block if block.endswith(b"\n") else block + b"\n"
        data = np.frombuffer(text, np.uint8)
        self.line_ends = np.flatnonzero(data == ord("\n")) + 1
        offsets = np.append(0, self.line_ends)
        has_quote = np.logical_or.reduceat(data == ord('"'), offsets[:-1])
        lines = _to_binary_array(text, offsets).filter(has_quote)
        self._from_outside = np.zeros(len(has_quote), bool)
        self._from_inside = np.ones(len(has_quote), bool)
        for states, pattern in zip(
            (self._from_outside, self._from_inside),
            _build_unclosed_quote_patterns(separator),
        ):
            states[has_quote] = pc.match_substring_regex(lines, pattern).to_numpy(
                zero_copy_only=False
            )

    def after_each_line(self, starts_quoted: bool) -> np.ndarray:
        """Return whether each line ends inside quotes: the state at the last reset, XORed with the toggles since."""
        toggle_parity = np.logical_xor.accumulate(
            self._from_outside & ~self._from_inside
        )
        is_reset = self._from_outside == self._from_inside
        base_states = np.append(
            starts_quoted, (self._from_outside ^ toggle_parity)[is_reset]
        )
        return base_states[np.cumsum(is_reset)] ^ toggle_parity


def _build_unclosed_quote_patterns(separator: str) -> tuple[str, str]:
    """Return two regexes for lines that end inside quotes: one for an unquoted start and one for a quoted start."""
    sep = rf"\x{ord(separator):02x}"
    unquoted = rf"[^{sep}\n]*"
    # After a quote, a backslash makes the parser treat the next separator or line ending as literal text.
    quoted_body = rf'(?:[^"\\]|\\.|"+\\{unquoted}[{sep}\n])*'
    through_field_end = rf'{quoted_body}"+(?:[^"\\{sep}\n]{unquoted})?{sep}'
    through_open_quote = rf'(?:"{through_field_end}|(?:[^"{sep}\n]{unquoted})?{sep})*"'
    return (
        rf"(?s)\A{through_open_quote}{quoted_body}\z",
        rf"(?s)\A(?:{through_field_end}{through_open_quote})?{quoted_body}\z",
    )


def _read_until_record_end(file: _Lines, start: int, separator: str) -> Iterator[bytes]:
    for block in file.blocks(start, file.size, _PEEK_BYTES):
        quoting = _Quoting(block, separator)
        if len(record_ends := quoting.line_ends[~quoting.after_each_line(True)]):
            yield block[: record_ends[0]]
            return
        yield block


def _to_binary_array(text: bytes, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(text)],
    )


def _build_single_record_block(chunks: list[bytes], lines_before: int) -> RecordBlock:
    return RecordBlock(
        pa.array([b"".join(chunks)], pa.large_binary()), np.array([lines_before])
    )
