"""Column expressions for identity data: fingerprints, stable ids, phone restoration, local timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fingerprint(col: Column | str) -> Column:
    """Upper-case MD5 hex of the UTF-8 text; NULL or empty text gives ''."""
    c = _c(col)
    return F.when(c.isNull() | (c == ""), F.lit("")).otherwise(F.upper(F.md5(c)))


def stable_id(col: Column | str) -> Column:
    """First 8 bytes of the MD5 digest read as a little-endian signed 64-bit integer."""
    h = F.md5(_c(col))
    # little-endian: the eight leading bytes in reverse order form the big-endian hex number
    reversed_hex = F.concat(*[F.substring(h, 2 * i + 1, 2) for i in range(7, -1, -1)])
    return F.conv(reversed_hex, 16, -10).cast("long")


LIMB_BITS = 24


def _decimal_limbs(digits: Column) -> Column:
    """A decimal number of any length as 24-bit limbs, the lowest first; zeros may follow the highest."""
    mask = F.lit((1 << LIMB_BITS) - 1).cast("long")
    width = (F.ceil(F.length(digits) / 9) * 9).cast("int")
    groups = F.regexp_extract_all(F.lpad(digits, width, F.lit("0")), F.lit("[0-9]{9}"), F.lit(0))

    def times_and_plus(limbs: Column, group: Column) -> Column:
        start = F.struct(group.cast("long").alias("carry"), F.array().cast("array<bigint>").alias("out"))

        def step(state: Column, limb: Column) -> Column:
            total = limb * F.lit(10 ** 9) + state["carry"]
            return F.struct(F.shiftright(total, LIMB_BITS).alias("carry"),
                            F.concat(state["out"], F.array(total.bitwiseAND(mask))).alias("out"))

        done = lambda s: F.concat(s["out"], F.array(s["carry"].bitwiseAND(mask), F.shiftright(s["carry"], LIMB_BITS)))
        return F.aggregate(limbs, start, step, done)

    return F.aggregate(groups, F.array().cast("array<bigint>"), times_and_plus)


def restore_phone(col: Column | str, key: int) -> Column:
    """Undo the phone obfuscation used in order messages.

    Up to 11 characters pass through. Longer values keep their first 3 and last 4 characters; the digits in
    between are a decimal number of any length that, XOR ``key`` (below 2^24), is the big-endian byte string of the
    original middle text. A blank value, a middle that is not a decimal number, or one whose bytes are not text gives
    NULL.
    """
    c = F.trim(_c(col))
    n = F.length(c)
    middle = F.substring(c, F.lit(4), n - F.lit(7))
    limbs = _decimal_limbs(F.when(middle.rlike("^[0-9]+$"), middle))
    mixed = F.transform(limbs, lambda x, i: F.when(i == 0, x.bitwiseXOR(F.lit(key))).otherwise(x))
    hexed = F.array_join(F.transform(F.reverse(mixed), lambda x: F.lpad(F.hex(x), LIMB_BITS // 4, "0")), "")
    text = F.try_validate_utf8(F.unhex(F.regexp_replace(hexed, "^(00)+(?=..)", "")).cast("string"))
    return (F.when(c.isNull() | (c == ""), F.lit(None).cast("string")).when(n <= 11, c)
            .otherwise(F.concat(F.substring(c, 1, 3), text, F.substring(c, -4, 4))))


def parse_local_timestamp(col: Column | str) -> Column:
    """Parse Chinese-locale 12-hour text such as ``20-10月-16 03.25.15.000000 下午`` into a timestamp.

    上午 marks hours before noon and 下午 noon onward; 12 o'clock 上午 is midnight. Unparseable text gives NULL.
    """
    t = F.regexp_replace(_c(col), "月", "")
    t = F.regexp_replace(F.regexp_replace(t, "上午", "AM"), "下午", "PM")
    return F.try_to_timestamp(t, F.lit("d-M-yy hh.mm.ss.SSSSSS a")).cast("timestamp")
