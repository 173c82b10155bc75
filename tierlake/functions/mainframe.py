"""Parse COBOL PICTURE clauses and decode packed decimals exported as hexadecimal text."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from tierlake.functions.text import null_unless_matches

# COBOL USAGE clauses, grouped by numeric encoding.
_PACKED_USAGES = {"COMP-3", "COMPUTATIONAL-3", "PACKED-DECIMAL"}
_BINARY_USAGES = {"COMP", "COMP-4", "COMP-5", "COMPUTATIONAL", "BINARY"}

# Negative sign nibbles; A, C, E and F are positive.
_MINUS_SIGNS = ["B", "D", "b", "d"]

_PICTURE_CLAUSE = re.compile(
    r"PIC(?:TURE)?\s+(?:IS\s+)?(?P<symbols>\S+?)"
    r"(?:\s+(?:USAGE\s+(?:IS\s+)?)?(?P<usage>(?!VALUE)[\w-]+))?(?:\s+VALUE\s.*)?\.?"
)


@dataclass(frozen=True)
class Picture:
    """A field's storage format: encoding, width in bytes and, for numeric fields, precision and scale."""

    encoding: str
    width: int
    digits: int = 0
    scale: int = 0
    signed: bool = False

    @classmethod
    def of(cls, clause: str) -> Picture:
        """The storage that a clause such as ``PIC S9(7)V99 COMP-3`` describes."""
        match = _PICTURE_CLAUSE.fullmatch(clause.strip().upper())
        symbols = (
            re.sub(r"(.)\((\d+)\)", lambda m: m[1] * int(m[2]), match["symbols"])
            if match
            else ""
        )
        usage = (match and match["usage"]) or "DISPLAY"
        if re.fullmatch(r"S?(9+V?9*|V9+)", symbols):
            digits = symbols.count("9")
            numeric_format = (
                digits,
                len(symbols.partition("V")[2]),
                symbols.startswith("S"),
            )
            if usage in _PACKED_USAGES:
                return cls("packed", digits // 2 + 1, *numeric_format)
            if usage in _BINARY_USAGES:
                return cls(
                    "binary",
                    2 if digits <= 4 else 4 if digits <= 9 else 8,
                    *numeric_format,
                )
            if usage == "DISPLAY":
                return cls("zoned", digits, *numeric_format)
        elif usage == "DISPLAY" and re.fullmatch(r"[XA9]+", symbols):
            return cls("text", len(symbols))
        elif usage == "DISPLAY" and re.fullmatch(r"[-+$*Z9,]+(\.[9Z]+)?[-+]?", symbols):
            # The first sign or currency symbol is not a digit position; only its repeats are.
            digits = len(re.sub(r"[,.]", "", symbols)) - len(set(symbols) & set("+-$"))
            scale = len(symbols.partition(".")[2].rstrip("+-"))
            return cls(
                "edited", len(symbols), digits, scale, "-" in symbols or "+" in symbols
            )
        raise ValueError(f"unsupported picture {clause!r}")

    @property
    def type_name(self) -> str:
        """The narrowest Spark type that can represent every value of the picture."""
        if self.encoding == "text":
            return "string"
        if self.scale or self.digits > 18:
            return f"decimal({self.digits},{self.scale})"
        return "int" if self.digits <= 9 else "bigint"


def decode_packed_decimal(hex_text: Column, picture: Picture) -> Column:
    """Decode a hex-encoded packed decimal: one nibble per digit, followed by a sign nibble."""
    num_digits = picture.width * 2 - 1
    digits = substring(
        null_unless_matches(hex_text, f"[0-9]{{{num_digits}}}[A-Fa-f]"), 1, num_digits
    )
    sign = when(substring(hex_text, -1, 1).isin(_MINUS_SIGNS), "-").otherwise("")
    return concat(
        sign, digits, lit(f"E-{picture.scale}" if picture.scale else "")
    ).try_cast(picture.type_name)
