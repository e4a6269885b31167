"""HTML character references, decoded as the HTML5 rules say."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

REFERENCE = r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"

# Names that also count without a semicolon, and with more text right behind them.
OPEN_NAMES = sorted((name for name in html5 if not name.endswith(";")), key=len, reverse=True)

UNKNOWN = "�"


def windows_character(number: int) -> str:
    """What 0x80 to 0x9f mean in a reference: the characters of the Windows code page, where it has one."""
    try:
        return bytes([number]).decode("cp1252")
    except UnicodeDecodeError:
        return chr(number)


def numbered_character(number: Column) -> Column:
    """The text of a numeric reference; null stands for a number that is too large."""
    low = number % 65536
    no_character = (number.between(1, 8) | (number == 11) | number.between(14, 31) | (number == 127)
                    | number.between(0xFDD0, 0xFDEF) | (low >= 0xFFFE))
    windows = F.lit([windows_character(n) for n in range(0x80, 0xA0)])
    return (F.when(number.isNull() | (number == 0) | (number > 0x10FFFF) | number.between(0xD800, 0xDFFF), UNKNOWN)
            .when(number.between(0x80, 0x9F), F.get(windows, (number - 0x80).cast("int")))
            .when(no_character, "")
            .otherwise(F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")))


def decoded_reference(reference: Column) -> Column:
    """The text that a reference (``&...``) stands for; one without a known name stays as it is."""
    name = F.substring(reference, 2, 40)
    names = F.map_from_arrays(F.lit(list(html5)), F.lit(list(html5.values())))
    open_name = F.regexp_extract(name, f"^(?:{'|'.join(OPEN_NAMES)})", 0)
    digits = F.regexp_extract(reference, "[0-9a-fA-F]+", 0)
    # Longer numbers than any character's need not be converted.
    short = F.length(F.ltrim(digits, F.lit("0"))) <= 9
    return (F.when(reference.rlike("^&#[xX]"), numbered_character(F.when(short, F.conv(digits, 16, 10).cast("bigint"))))
            .when(reference.rlike("^&#"), numbered_character(F.when(short, digits.cast("bigint"))))
            .otherwise(F.coalesce(
                F.try_element_at(names, name),
                F.when(open_name != "", F.concat(F.try_element_at(names, open_name), F.substring(name, F.length(open_name) + 1, F.lit(40)))),
                reference)))


def decode_references(text: Column) -> Column:
    """The text with every reference decoded once."""
    between, found = F.split(text, REFERENCE), F.regexp_extract_all(text, F.lit(REFERENCE), 0)
    return F.array_join(F.zip_with(between, found, lambda a, b: F.concat(a, F.coalesce(decoded_reference(b), F.lit("")))), "")
