"""Column expressions for codes, numbers and Chinese text.

All are built from Spark's native string and regex functions, so they run
inside whole-stage code generation with no Python in the data path.  Patterns
use explicit character classes: Spark's ``\\d`` and ``\\w`` are ASCII-only,
and ``\\W`` would delete Chinese characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def trim_space(text: Column) -> Column:
    """Without white space of any kind at either end (``trim`` takes U+0020 only)."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_prefix(code) -> Column:
    """Project code of a sub-project code: first 30 characters if it contains 'FS', else first 24."""
    code = _c(code)
    return F.when(code.contains("FS"), F.substring(code, 1, 30)).otherwise(F.substring(code, 1, 24))


def digits_only(s) -> Column:
    """Keep ASCII digits 0-9 only (full-width digits are removed, not converted)."""
    return F.regexp_replace(_c(s), r"[^0-9]", "")


def strip_nonword(s) -> Column:
    """Delete every character that is not a letter, a decimal digit or '_' (Chinese is kept)."""
    return F.regexp_replace(_c(s), r"[^\p{L}\p{Nd}_]", "")


def strip_cjk(s) -> Column:
    """Delete the common CJK ideographs U+4E00..U+9FA5."""
    return F.regexp_replace(_c(s), "[一-龥]", "")


def strip_unprintable(s) -> Column:
    """Delete control and separator characters other than the plain space."""
    return F.regexp_replace(_c(s), r"[\p{C}\p{Z}&&[^ ]]", "")


# an optional sign, digits with an optional fraction (or a fraction alone), an optional exponent
NUMBER_PATTERN = r"(?U)^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_numeric(s) -> Column:
    """True when the text (trimmed of white space) is a plain decimal number; NULL for NULL."""
    s = _c(s)
    return F.when(s.isNotNull(), s.rlike(NUMBER_PATTERN))


UNSIGNED_NUMBER = r"[0-9]+(?:\.[0-9]+)?"


def extract_numbers(s) -> Column:
    """Array of every unsigned integer or decimal written with ASCII digits, left to right."""
    return F.regexp_extract_all(_c(s), F.lit(UNSIGNED_NUMBER), 0)


# Chinese numerals: formal digit forms and their plain equivalents, and the plain digits 1-9
FORMAL_DIGITS, PLAIN_DIGITS = "壹贰叁肆伍陆柒捌玖拾佰仟", "一二三四五六七八九十百千"
CN_DIGITS, ASCII_DIGITS = "一二三四五六七八九", "123456789"
_D = f"[{CN_DIGITS}]"
CN_NUMERAL = f"^(?:({_D})万)?(?:({_D})千)?零?(?:({_D})百)?零?(?:({_D})?(十))?({_D})?$"


def numeral_value(s) -> Column:
    """Integer value of a short numeral written in ASCII digits or Chinese characters.

    Formal forms (壹贰叁...) read as plain ones (一二三...), and 两 as 二.
    Handles the positional form up to 万 (e.g. 九, 十二, 二十三, 一百零五,
    三千); anything else gives NULL.
    """
    s = F.translate(_c(s), FORMAL_DIGITS + "两", PLAIN_DIGITS + "二")

    def part(group: int) -> Column:
        d = F.regexp_extract(s, CN_NUMERAL, group)
        return F.when(d == "", F.lit(0)).otherwise(F.translate(d, CN_DIGITS, ASCII_DIGITS).cast("int"))

    tens = F.when(F.regexp_extract(s, CN_NUMERAL, 5) == "", F.lit(0)).otherwise(
        F.when(F.regexp_extract(s, CN_NUMERAL, 4) == "", F.lit(1)).otherwise(part(4)))
    chinese = part(1) * 10000 + part(2) * 1000 + part(3) * 100 + tens * 10 + part(6)
    return (F.when(s.rlike(r"^[0-9]+$"), s.try_cast("bigint"))
            .when((s != "") & s.rlike(CN_NUMERAL), chinese.cast("bigint"))
            .when(s == "零", F.lit(0).cast("bigint")))


def float_text(x) -> Column:
    """A double as the shortest text that reads back to it, written as Python writes floats:
    plain digits with at least one decimal between 1e-4 and 1e16, else ``<mantissa>e<sign><2+ digits>``.

    Java's own text switches to exponents below 1e-3 and from 1e7 on, so values
    in those ranges are rewritten from the same digits.  The digits are Java's:
    on this JDK a value needing 16-17 significant digits can get one digit more
    than the shortest form.
    """
    x = _c(x)
    java = x.cast("string")
    m = r"^(-?[0-9.]+)E(-?)([0-9]+)$"
    mantissa = F.regexp_replace(F.regexp_extract(java, m, 1), r"\.0$", "")
    digits = F.regexp_extract(java, m, 3)
    exponent = F.concat(F.lit("e"), F.when(F.regexp_extract(java, m, 2) == "-", F.lit("-")).otherwise(F.lit("+")),
                        F.when(F.length(digits) < 2, F.lpad(digits, 2, "0")).otherwise(digits))
    plain = F.regexp_replace(x.cast("decimal(38,20)").cast("string"), "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    ax = F.abs(x)
    return (F.when(x.isNull(), F.lit(None).cast("string"))
            .when(~java.contains("E"), java)
            .when((ax >= 1e-4) & (ax < 1e16), plain)
            .otherwise(F.concat(mantissa, exponent)))
