"""Brand registry: usable brands, effective tags, backfill scope and credentials."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import blank_to

_DAY = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def effective_tag() -> Column:
    """A registry row's brand tag: ``brand_tag`` unless blank, else ``brand_<index>``."""
    return F.coalesce(blank_to("brand_tag"), F.concat(F.lit("brand_"), F.col("brand_index").cast("string")))


def usable_brands(registry: DataFrame) -> DataFrame:
    """Registry rows with shop, API version, token and database all set, with tag and display name."""
    ok = F.lit(True)
    for c in ("shop_name", "api_version", "access_token", "db_database"):
        ok = ok & F.col(c).isNotNull() & (F.col(c) != F.lit(""))
    return registry.where(ok).select(
        "brand_index",
        effective_tag().alias("brand"),
        F.coalesce(blank_to("brand_name"), F.upper(effective_tag())).alias("brand_name"),
        "shop_name",
        "api_version",
    )


def registered_tags(registry: DataFrame) -> DataFrame:
    """Effective tag of every registry row, usable or not."""
    return registry.select(effective_tag().alias("brand")).distinct()


def keep_brands(facts: DataFrame, brands: DataFrame) -> DataFrame:
    """Facts of the listed brands only (a semi join on the small brand table)."""
    return facts.join(F.broadcast(brands.select("brand")), "brand", "left_semi")


def parse_day(text: str) -> dt.date:
    """A 'YYYY-MM-DD' text (anything after a 'T' is ignored) as a real calendar day."""
    head = str(text).split("T", 1)[0]
    if not _DAY.match(head):
        raise ValueError(f"not a YYYY-MM-DD day: {text!r}")
    try:
        return dt.date.fromisoformat(head)
    except ValueError as exc:
        raise ValueError(f"not a calendar day: {text!r}") from exc


def day_range(start: str, end: str) -> tuple[dt.date, dt.date]:
    """Validated inclusive day range; start after end is an error."""
    s, e = parse_day(start), parse_day(end)
    if s > e:
        raise ValueError(f"start {s} is after end {e}")
    return s, e


def days_column(start: dt.date, end: dt.date) -> Column:
    """Array of every day from start to end inclusive."""
    return F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))


def brand_day_grid(brands: DataFrame, start: str, end: str) -> DataFrame:
    """Every brand paired with every day of the inclusive range (validated first)."""
    s, e = day_range(start, end)
    return brands.select("brand", F.explode(days_column(s, e)).alias("date"))


def session_rejects(sessions: DataFrame, registry: DataFrame) -> DataFrame:
    """Session records whose brand matches no registered tag."""
    return (
        sessions.join(registered_tags(registry), "brand", "left_anti")
        .select("session_id", "received_at", "brand", "started_at")
        .dropDuplicates(["session_id", "received_at"])
        .withColumn("reason", F.lit("unknown_brand"))
    )


def decrypt_tokens(registry: DataFrame, key: Column) -> DataFrame:
    """Decrypt ``base64(iv):base64(cipher)`` tokens with AES-256-CBC; plain tokens pass through.

    ``key`` is a Column (for example from a one-row secrets table), so the key
    never appears as a literal in query plans. It is padded with zero bytes or
    cut to 32 bytes. Rows whose base64, vector length or padding is invalid are dropped.
    """
    tok = F.col("access_token")
    plain = tok.isNull() | (tok == F.lit("")) | ~tok.contains(":")
    parts = F.split(tok, ":")
    iv = F.try_to_binary(parts.getItem(0), F.lit("base64"))
    data = F.try_to_binary(parts.getItem(1), F.lit("base64"))
    kb = F.encode(key, "UTF-8")
    key32 = F.substring(F.concat(kb, F.unhex(F.lit("00" * 32))), 1, 32)
    decrypted = F.try_aes_decrypt(F.concat(iv, data), key32, F.lit("CBC"), F.lit("PKCS"))
    text = F.make_valid_utf8(decrypted.cast("string"))
    ok_cipher = iv.isNotNull() & data.isNotNull() & (F.length(iv) == 16) & decrypted.isNotNull()
    return (
        registry.where(plain | ok_cipher)
        .select("brand_index", F.when(plain, tok).otherwise(text).alias("access_token"))
    )


def select_brands(brands: DataFrame, tag: str | None = None, index: int | None = None) -> DataFrame:
    """Usable brands narrowed to a tag and/or registry index; both must match when both are given.

    A filter that matches no usable brand is an error (checked on the small brand table).
    """
    out = brands
    if tag is not None:
        out = out.where(F.col("brand") == F.lit(tag))
    if index is not None:
        out = out.where(F.col("brand_index") == F.lit(int(index)))
    if (tag is not None or index is not None) and out.limit(1).count() == 0:
        raise ValueError(f"no usable brand matches tag={tag!r} index={index!r}")
    return out


def union_brands(frames_by_brand: dict) -> DataFrame:
    """Tag each brand's separate DataFrame with its brand and append them into one."""
    from functools import reduce

    tagged = [df.withColumn("brand", F.lit(b)) for b, df in frames_by_brand.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
