"""Session-grain traffic: counting rules, the daily and hourly snapshots and hourly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.expressions import blank_to, local_date, local_hour, path_key
from storelens.operators.brands import days_column, day_range, keep_brands
from storelens.schemas import DIMENSIONS
from storelens.session import DEFAULT_TZ, fixed_partitions

# Traffic classes every traffic metric counts; bots are counted on purpose.
COUNTED_CLASSES = ("human", "bot")


def clean_dimensions() -> list:
    """The 8 dimensions with blanks folded: page type to 'Unknown', the others to NULL."""
    cols = [blank_to("landing_page_type", "Unknown").alias("landing_page_type")]
    cols += [blank_to(d).alias(d) for d in DIMENSIONS[1:]]
    return cols


def countable(sessions: DataFrame, brands: DataFrame) -> DataFrame:
    """The records that traffic reports count: class 'human' or 'bot', of the listed brands."""
    return keep_brands(sessions.where(F.col("human_or_bot_session").isin(*COUNTED_CLASSES)), brands)


def one_record_per_session(sessions: DataFrame, dimensions: bool = True) -> DataFrame:
    """The record that stands for each session_id: earliest received, ties broken on the other columns.

    Without ``dimensions``, the landing and campaign columns are neither read nor shuffled. They come
    last in the order, so the other columns are the same either way.

    Records are shuffled once by session_id (no skew: ids are near unique) and
    reduced there. Re-deliveries are rare, so a map-side partial aggregation
    would sort every record for almost no reduction; repartitioning first skips it.
    """
    cols = ["received_at", "brand", "started_at", "human_or_bot_session", "added_to_cart", *DIMENSIONS * dimensions]
    first = sessions.repartition("session_id").groupBy("session_id").agg(F.min(F.struct(*cols)).alias("_r"))
    return first.select("session_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def one_record_per_session_by_day(sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """As ``one_record_per_session``, with the local ``date`` and each brand-day whole in one partition.

    What groups by brand and day afterwards, or stores brand-days, then needs no further shuffle. Copies of a
    session share brand and day as a rule, so records are reduced within their brand-day. Whether
    an id is left in several of them is found from the ids alone; only then are the earliest looked for.
    """
    with fixed_partitions(sessions.sparkSession):
        first = first_records_of_days(sessions, tz).checkpoint()
    several = first.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(F.col("session_id").alias("_id")).checkpoint()
    if several.isEmpty():
        return first
    is_same = F.col("session_id").eqNullSafe(F.col("_id"))
    rest = [c for c in first.columns if c != "session_id"]
    order = ["received_at", "brand", "started_at"]
    earliest = first.join(several, is_same, "left_semi").groupBy("session_id").agg(F.min(F.struct(*order, *[c for c in rest if c not in order])).alias("_r"))
    once = first.join(several, is_same, "left_anti").unionByName(earliest.select("session_id", *[F.col(f"_r.{c}").alias(c) for c in rest]))
    with fixed_partitions(sessions.sparkSession):
        return once.repartition("brand", "date").checkpoint()


def first_records_of_days(sessions: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The earliest record of each session_id within each brand and local ``date``, a brand-day whole in one partition."""
    cols = ["received_at", "started_at", "human_or_bot_session", "added_to_cart", *DIMENSIONS]
    dated = sessions.select("session_id", "brand", local_date("started_at", tz).alias("date"), *cols).repartition("brand", "date")
    first = dated.groupBy("brand", "date", "session_id").agg(F.min(F.struct(*cols)).alias("_r"))
    return first.select("session_id", "brand", "date", *[F.col(f"_r.{c}").alias(c) for c in cols])


def counted_sessions(
    sessions: DataFrame,
    brands: DataFrame,
    tz: str = DEFAULT_TZ,
    require_path: bool = False,
    one_per_session: bool = False,
    dimensions: bool = True,
) -> DataFrame:
    """One row per counted session: each session_id once, class 'human' or 'bot', usable brand.

    Every session_id with a countable record is represented by one of these (see
    ``one_record_per_session``). The path rule applies to that record, so a session is counted
    at most once and the hourly totals always cover the snapshot. Adds the local ``date`` and
    ``hour`` of ``started_at``, cleans the dimensions and turns the cart flag
    into a non-NULL boolean ``atc``. With ``require_path``, sessions without a
    landing path are left out (the snapshot rule). Pass ``one_per_session`` when
    ``sessions`` already went through ``one_record_per_session``, and leave out the
    ``dimensions`` for totals that do not need them. A ``date`` that such sessions hold is kept.
    """
    s = countable(sessions, brands)
    s = s if one_per_session else one_record_per_session(s, dimensions)
    if require_path:
        s = s.where(F.col("landing_page_path").isNotNull() & (F.col("landing_page_path") != F.lit("")))
    return s.select(
        "session_id",
        "brand",
        "date" if one_per_session and "date" in s.columns else local_date("started_at", tz).alias("date"),
        local_hour("started_at", tz).alias("hour"),
        "started_at",
        *(clean_dimensions() if dimensions else []),
        F.coalesce(F.col("added_to_cart"), F.lit(False)).alias("atc"),
    )


def _measures() -> list:
    return [
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("atc")).alias("sessions_with_cart_additions"),
    ]


def attach_products(facts: DataFrame, chosen: DataFrame, with_type: bool = False) -> DataFrame:
    """Left join facts to the chosen mapping row of their path key (one row per brand and key).

    Adds ``product_id`` and ``product_title`` (and ``product_type`` when asked).
    The row count never changes, since the mapping side is unique per key.
    """
    right = chosen.select(
        "brand",
        F.col("path_key").alias("_pk"),
        "product_id",
        F.col("title").alias("product_title"),
        *(["product_type"] if with_type else []),
    )
    return facts.withColumn("_pk", path_key("landing_page_path")).join(right, ["brand", "_pk"], "left").drop("_pk")


def sessions_daily(counted: DataFrame, chosen: DataFrame, with_type: bool = False) -> DataFrame:
    """Daily snapshot: sessions and cart sessions per brand, date and the 8 dimensions, with the product.

    ``counted`` must come from ``counted_sessions(..., require_path=True)``.
    Aggregates before the mapping join, so the join sees one row per combination.
    """
    agg = counted.groupBy("brand", "date", *DIMENSIONS).agg(*_measures())
    out = attach_products(agg, chosen, with_type)
    extra = ["product_type"] if with_type else []
    return out.select("brand", "date", *DIMENSIONS, "product_id", "product_title", *extra,
                      "sessions", "sessions_with_cart_additions")


def sessions_hourly(counted: DataFrame, chosen: DataFrame) -> DataFrame:
    """Hourly session detail: as the daily snapshot, with the local hour as one more key."""
    agg = counted.groupBy("brand", "date", "hour", *DIMENSIONS).agg(*_measures())
    out = attach_products(agg, chosen)
    return out.select("brand", "date", "hour", *DIMENSIONS, "product_id", "product_title",
                      "sessions", "sessions_with_cart_additions")


def sessions_by_hour(counted: DataFrame) -> DataFrame:
    """Sessions and cart sessions per brand, date and hour (no landing path needed)."""
    return counted.groupBy("brand", "date", "hour").agg(*_measures())


def densify_hours(by_hour: DataFrame, brands: DataFrame, start: str, end: str) -> DataFrame:
    """Exactly 24 zero-filled rows per brand and day of the range; sessions outside it are left out."""
    s, e = day_range(start, end)
    grid = brands.select("brand", F.explode(days_column(s, e)).alias("date")).select(
        "brand", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    counts = by_hour.where(F.col("date").between(F.lit(s), F.lit(e)))
    return grid.join(counts, ["brand", "date", "hour"], "left").select(
        "brand",
        "date",
        "hour",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("number_of_sessions"),
        F.coalesce("sessions_with_cart_additions", F.lit(0)).cast("long").alias("number_of_atc_sessions"),
        F.lit(None).cast("long").alias("adjusted_number_of_sessions"),
    )


def top_sessions(snapshot: DataFrame, page_size: int = 1000, offset: int = 0) -> DataFrame:
    """One page of each brand-day's snapshot rows by sessions descending, in a total order.

    Ties are broken by the 8 dimensions ascending, NULL first, so consecutive
    pages never overlap. The rank filter lets Spark keep only the top rows per
    partition before the shuffle.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("brand", "date").orderBy(
        F.col("sessions").desc(), *[F.col(d).asc_nulls_first() for d in DIMENSIONS]
    )
    ranked = snapshot.withColumn("rank", F.row_number().over(w))
    return ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + page_size)).select(
        "brand", "date", "rank", *DIMENSIONS, "product_id", "product_title",
        "sessions", "sessions_with_cart_additions",
    )


def report_facts(rows: DataFrame, chosen: DataFrame, with_hour: bool, with_type: bool = False) -> DataFrame:
    """Kept report rows as snapshot (or hourly detail) facts: blanks folded, counts as longs, product attached.

    Rows are not merged; each keeps its (fetch_id, row_index) identity.
    """
    from storelens.functions.expressions import count_from_text

    kept = rows.where(F.col("reason").isNull())
    hour = [F.col("hour_of_day").cast("int").alias("hour")] if with_hour else []
    facts = kept.select(
        "fetch_id", "row_index", "brand", "date", *hour, *clean_dimensions(),
        count_from_text("sessions").alias("sessions"),
        count_from_text("sessions_with_cart_additions").alias("sessions_with_cart_additions"),
    )
    out = attach_products(facts, chosen, with_type)
    return out.select(
        "fetch_id", "row_index", "brand", "date", *(["hour"] if with_hour else []), *DIMENSIONS,
        "product_id", "product_title", *(["product_type"] if with_type else []), "sessions", "sessions_with_cart_additions",
    )


def report_summary(rows: DataFrame, days: DataFrame) -> DataFrame:
    """Dense 24-hour summary of the chosen hourly-total runs; a repeated hour keeps its last row.

    ``days`` holds the (brand, date) of every chosen run, so a complete run
    without rows still gives 24 zero rows.
    """
    from storelens.functions.expressions import count_from_text
    from storelens.sources.report_pages import last_row_per_hour

    kept = rows.where(F.col("reason").isNull()).select(
        "brand", "date", F.col("hour_of_day").cast("int").alias("hour"), "page_offset", "row_index",
        count_from_text("sessions").alias("sessions"),
        count_from_text("sessions_with_cart_additions").alias("sessions_with_cart_additions"),
    )
    last = last_row_per_hour(kept)
    grid = days.select("brand", "date", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return grid.join(last, ["brand", "date", "hour"], "left").select(
        "brand", "date", "hour",
        F.coalesce("sessions", F.lit(0)).cast("long").alias("number_of_sessions"),
        F.coalesce("sessions_with_cart_additions", F.lit(0)).cast("long").alias("number_of_atc_sessions"),
        F.lit(None).cast("long").alias("adjusted_number_of_sessions"),
    )


def filter_local_days(sessions: DataFrame, start, end, tz: str = DEFAULT_TZ) -> DataFrame:
    """Sessions that started on local days ``start``..``end``, as a half-open range on the raw
    timestamp (bounds converted to UTC), so the filter reaches the Parquet scan."""
    import datetime as dt
    from zoneinfo import ZoneInfo

    z = ZoneInfo(tz)
    lo = dt.datetime.combine(start, dt.time()).replace(tzinfo=z).astimezone(dt.timezone.utc)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time()).replace(tzinfo=z).astimezone(dt.timezone.utc)
    return sessions.where((F.col("started_at") >= F.lit(lo)) & (F.col("started_at") < F.lit(hi)))


def enrich_products(facts: DataFrame, chosen: DataFrame) -> DataFrame:
    """Fill product id and title of stored facts from the chosen mapping row of their path key.

    Where the fact's id or title is NULL and the match has either, both are
    taken from the match; other rows are unchanged and the row count never changes.
    """
    right = chosen.select("brand", F.col("path_key").alias("_pk"), F.col("product_id").alias("_mid"),
                          F.col("title").alias("_mtitle"))
    j = facts.withColumn("_pk", path_key("landing_page_path")).join(right, ["brand", "_pk"], "left")
    take = (F.col("product_id").isNull() | F.col("product_title").isNull()) & (
        F.col("_mid").isNotNull() | F.col("_mtitle").isNotNull())
    return j.withColumn("product_id", F.when(take, F.col("_mid")).otherwise(F.col("product_id"))).withColumn(
        "product_title", F.when(take, F.col("_mtitle")).otherwise(F.col("product_title"))
    ).drop("_pk", "_mid", "_mtitle")


def latest_by_key(df: DataFrame, keys: list, order: list) -> DataFrame:
    """The last row per key by ``order`` (a later row replaces, it is not summed).

    One aggregation taking the greatest (order..., row) struct per key, which
    partially aggregates before the shuffle instead of sorting whole groups.
    """
    rest = [c for c in df.columns if c not in keys]
    ordering = [F.col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*ordering, *rest)).alias("_w"))
    return best.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in rest])


def hours_ascending(summary: DataFrame) -> DataFrame:
    """Hourly totals in hour order within each brand and day."""
    return summary.orderBy("brand", "date", "hour")


def concat_pages(*frames: DataFrame) -> DataFrame:
    """Append pages, keeping duplicates."""
    from functools import reduce

    return reduce(lambda a, b: a.unionByName(b), frames)
