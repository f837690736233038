"""CSV dialects that feedgate writes, with matching reader and writer options."""

import uuid
from dataclasses import dataclass

# Spark's default timestamp formats only have millisecond precision.
_TIME_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Dialect:
    """A CSV dialect that uses Spark's default quoting: double quotes with backslash escapes.

    ``trim`` strips leading and trailing characters up to U+0020 on write. ``keep_empty`` reads a
    quoted empty field as an empty string; otherwise it is null, like an unquoted one. With
    ``multiline`` disabled, values cannot contain line breaks and files are splittable across tasks.
    """

    separator: str
    header: bool
    trim: bool
    keep_empty: bool = False
    multiline: bool = True

    def write_options(self) -> dict[str, str | bool]:
        return {
            **self._layout(),
            "ignoreLeadingWhiteSpace": self.trim,
            "ignoreTrailingWhiteSpace": self.trim,
        }

    def read_options(self) -> dict[str, str | bool]:
        options = {**self._layout(), "multiLine": self.multiline, "mode": "FAILFAST"}
        if self.keep_empty:
            # Spark reads any field equal to nullValue as null, quoted or not. With a random
            # sentinel that appears in no file, only unquoted empty fields become null.
            options["nullValue"] = uuid.uuid4().hex
        return options

    def _layout(self) -> dict[str, str | bool]:
        # Set lineSep explicitly: auto-detection can pick up a carriage return inside a value.
        return {
            "sep": self.separator,
            "header": self.header,
            "lineSep": "\n",
            **_TIME_FORMATS,
        }


FEED = Dialect("|", header=False, trim=True)
LOSSLESS_FEED = Dialect("|", header=True, trim=False, keep_empty=True)
CSV_WITH_HEADER = Dialect(",", header=True, trim=False)
SAMPLE_CSV = Dialect(",", header=False, trim=False)
