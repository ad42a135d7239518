"""Landing-path mapping: catalog pages to products, the upsert, and the row each path key uses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.expressions import blank_to, local_date, path_key, product_path
from storelens.session import DEFAULT_TZ

_PRODUCT_FIELDS = "struct<id: bigint, handle: string, title: string, status: string, product_type: string>"


def decode_catalog_pages(pages: DataFrame) -> DataFrame:
    """One row per product object listed by a status-200 catalog response, fields as given."""
    ok = pages.where(F.col("http_status") == 200)
    body = F.from_json(F.col("body"), "struct<products: array<string>>")
    listed = ok.select(
        "fetch_id", "brand", "sync_id", "fetched_at",
        F.when(F.col("body").rlike(r"^\s*\{"), body.getField("products")).alias("products"),
    )
    elems = listed.select(
        "fetch_id", "brand", "sync_id", "fetched_at",
        F.posexplode("products").alias("position", "elem"),
    ).where(F.col("elem").rlike(r"^\s*\{"))
    p = F.from_json(F.col("elem"), _PRODUCT_FIELDS)
    return elems.select(
        "fetch_id",
        F.col("position").cast("int").alias("position"),
        "brand",
        "sync_id",
        "fetched_at",
        p.getField("id").alias("product_id"),
        p.getField("handle").alias("handle"),
        p.getField("title").alias("title"),
        p.getField("status").alias("status"),
        p.getField("product_type").alias("product_type"),
    )


def catalog_to_mapping(products: DataFrame) -> DataFrame:
    """Mapping rows of decoded catalog products, with the order key they are applied in."""
    return products.where(F.col("handle").isNotNull() & (F.col("handle") != F.lit(""))).select(
        "brand",
        product_path("handle").alias("landing_page_path"),
        F.col("product_id").cast("string").alias("product_id"),
        blank_to("status").alias("status"),
        blank_to("title").alias("title"),
        blank_to("product_type").alias("product_type"),
        F.col("fetched_at").alias("last_synced_at"),
        F.struct(F.lit(1).alias("src"), F.col("fetched_at").alias("at"), "fetch_id", "position").alias("_order"),
    )


def upsert_mapping(current: DataFrame, products: DataFrame) -> DataFrame:
    """Apply every decoded catalog product to the stored mapping; the last application wins.

    Rows match on (brand, exact path). Untouched rows keep all their values;
    no row is ever deleted, so a renamed product keeps its old path too.
    Implemented as one aggregation keyed by (brand, path) taking the row with
    the greatest application order, so it partially aggregates before the shuffle.
    """
    old = current.select(
        "brand", "landing_page_path", "product_id", "status", "title", "product_type", "last_synced_at",
        F.struct(
            F.lit(0).alias("src"),
            F.lit(None).cast("timestamp").alias("at"),
            F.lit(None).cast("long").alias("fetch_id"),
            F.lit(None).cast("int").alias("position"),
        ).alias("_order"),
    )
    new = catalog_to_mapping(products)
    payload = ["product_id", "status", "title", "product_type", "last_synced_at"]
    both = old.unionByName(new)
    latest = both.groupBy("brand", "landing_page_path").agg(
        F.max(F.struct("_order", *payload)).alias("_w")
    )
    return latest.select("brand", "landing_page_path", *[F.col(f"_w.{c}").alias(c) for c in payload])


def beside_traffic(chosen: DataFrame, at_most: int = 2_000_000) -> DataFrame:
    """The chosen mapping, computed once, for joins with traffic.

    A catalog is small beside the traffic. Up to ``at_most`` rows (about 300 MB) it is sent to the executors, so that
    the traffic stays where it is; a larger one is joined as Spark decides.
    """
    chosen = chosen.checkpoint()
    return chosen.hint("broadcast") if chosen.count() <= at_most else chosen


def choose_per_path_key(mapping: DataFrame) -> DataFrame:
    """The mapping row each path key uses: latest sync (NULL oldest), then greatest product_id.

    One row per (brand, path_key), so joins on the key never fan out.
    """
    keyed = mapping.select(
        "brand",
        path_key("landing_page_path").alias("path_key"),
        F.struct(
            F.col("last_synced_at").alias("s"),
            F.col("product_id").alias("p"),
            "product_id", "title", "product_type", "status", "landing_page_path",
        ).alias("_r"),
    )
    chosen = keyed.groupBy("brand", "path_key").agg(F.max("_r").alias("_r"))
    return chosen.select(
        "brand", "path_key",
        *[F.col(f"_r.{c}").alias(c) for c in ("product_id", "title", "product_type", "status", "landing_page_path")],
    )


def audit_catalog_syncs(pages: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per catalog sync: response counts, products, first failure and whether it finished."""
    objs = F.from_json(F.col("body"), "struct<products: array<string>>").getField("products")
    n_products = F.when(
        F.col("body").rlike(r"^\s*\{"),
        F.size(F.filter(objs, lambda e: e.rlike(r"^\s*\{"))),
    )
    r = pages.select(
        "sync_id", "brand", "fetched_at", "fetch_id", "http_status", "link",
        F.when(F.col("http_status") == 200, F.greatest(F.coalesce(n_products, F.lit(0)), F.lit(0))).alias("n"),
        F.greatest(F.coalesce(F.when(F.col("body").rlike(r"^\s*\{"), F.size(objs)), F.lit(0)), F.lit(0)).alias("listed"),
    )
    failed = (F.col("http_status") != 200) & (F.col("http_status") != 429)
    has_next = F.coalesce(F.col("link").rlike(r'(?i)[;\s]rel=("next"|next(?=\s*([;,]|$)))'), F.lit(False))
    agg = r.groupBy("sync_id").agg(
        F.min("brand").alias("brand"),
        F.min("fetched_at").alias("started_at"),
        F.count_if(F.col("http_status") == 200).alias("ok_pages"),
        F.count_if(F.col("http_status") == 429).alias("throttled"),
        F.min(F.when(failed, F.struct("fetched_at", "fetch_id", "http_status"))).alias("_fail"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("products"),
        F.max(F.struct("fetched_at", "fetch_id", "http_status", "listed", has_next.alias("next"))).alias("_last"),
    )
    complete = (
        F.col("_fail").isNull()
        & (F.col("_last.http_status") == 200)
        & ((F.col("_last.listed") == 0) | ~F.col("_last.next"))
    )
    return agg.select(
        "sync_id",
        "brand",
        "started_at",
        local_date("started_at", tz).alias("sync_day"),
        "ok_pages",
        "throttled",
        F.col("_fail.http_status").alias("failed_status"),
        "products",
        complete.alias("complete"),
    )


def catalog_sync_state(audit: DataFrame, brands: DataFrame) -> DataFrame:
    """Job state: the last local day each usable brand completed a catalog sync."""
    done = audit.where("complete").join(brands.select("brand"), "brand", "left_semi")
    return done.groupBy("brand").agg(
        F.lit("last_product_sync_date").alias("key_name"),
        F.date_format(F.max("sync_day"), "yyyy-MM-dd").alias("key_value"),
    )


def stale_catalog_brands(brands: DataFrame, audit: DataFrame, today) -> DataFrame:
    """Usable brands with no complete sync on ``today``, with their last complete sync day."""
    done = audit.where(F.col("complete") & (F.col("sync_day") <= F.lit(today)))
    last = done.groupBy("brand").agg(
        F.max("sync_day").alias("last_sync_day"),
        F.max(F.col("sync_day") == F.lit(today)).alias("_today"),
    )
    return (
        brands.select("brand")
        .join(last, "brand", "left")
        .where(~F.coalesce(F.col("_today"), F.lit(False)))
        .select("brand", "last_sync_day")
    )


def mapping_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change log of the upsert: added, updated or only re-stamped paths."""
    b = before.select(
        "brand", "landing_page_path",
        *[F.col(c).alias(f"old_{c}") for c in ("product_id", "status", "title", "product_type", "last_synced_at")],
        F.lit(True).alias("_had"),
    )
    j = after.join(b, ["brand", "landing_page_path"], "left")
    differs = F.lit(False)
    for c in ("product_id", "status", "title", "product_type"):
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"old_{c}"))
    stamp = ~F.col("last_synced_at").eqNullSafe(F.col("old_last_synced_at"))
    change = (
        F.when(F.col("_had").isNull(), F.lit("added"))
        .when(differs, F.lit("updated"))
        .when(stamp, F.lit("resynced"))
    )
    return j.select(
        "brand", "landing_page_path", change.alias("change"),
        F.col("old_product_id"), F.col("product_id").alias("new_product_id"), "last_synced_at",
    ).where(F.col("change").isNotNull())


def catalog_renames(mapping: DataFrame) -> DataFrame:
    """Products reachable by two or more stored paths, with their newest path."""
    return (
        mapping.where(F.col("product_id").isNotNull())
        .groupBy("brand", "product_id")
        .agg(
            F.count(F.lit(1)).alias("paths"),
            F.max(F.struct("last_synced_at", "landing_page_path")).getField("landing_page_path").alias("latest_path"),
        )
        .where(F.col("paths") >= 2)
    )


def mapping_fanout(mapping: DataFrame) -> DataFrame:
    """Path keys shared by two or more stored rows, with the product the jobs use."""
    keyed = mapping.select("brand", path_key("landing_page_path").alias("path_key"), "product_id", "last_synced_at")
    return (
        keyed.groupBy("brand", "path_key")
        .agg(
            F.count(F.lit(1)).alias("mapping_rows"),
            F.count_distinct("product_id").alias("product_ids"),
            F.max(F.struct("last_synced_at", "product_id")).getField("product_id").alias("chosen_product_id"),
        )
        .where(F.col("mapping_rows") >= 2)
    )


def product_types(mapping: DataFrame) -> DataFrame:
    """One product type per (brand, product_id): the latest-synced row, then greatest path; 'Unknown' if NULL."""
    return (
        mapping.where(F.col("product_id").isNotNull())
        .groupBy("brand", "product_id")
        .agg(F.max(F.struct("last_synced_at", "landing_page_path", "product_type")).alias("_r"))
        .select("brand", "product_id", F.coalesce(F.col("_r.product_type"), F.lit("Unknown")).alias("product_type"))
    )


def read_job_state(state: DataFrame, key_name: str) -> DataFrame:
    """(brand, key_value) of one state key; a brand without the key has no row (reads as NULL)."""
    return state.where(F.col("key_name") == F.lit(key_name)).select("brand", "key_value")


def upsert_job_state(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Set state keys: an update replaces the stored value of its (brand, key_name)."""
    kept = state.join(updates.select("brand", "key_name"), ["brand", "key_name"], "left_anti")
    return kept.unionByName(updates.select("brand", "key_name", "key_value"))


def product_history(products: DataFrame, audit: DataFrame) -> DataFrame:
    """From when to when each product had which handle, title, status and type, by the complete syncs of its brand.

    A period is an unbroken run of syncs that list the product in the same state. A sync that does not list the product ends its period.
    """
    state = ["handle", "title", "status", "product_type"]
    in_order = Window.partitionBy("brand").orderBy("started_at", "sync_id")
    syncs = audit.where("complete").select(
        "brand", "sync_id", "started_at", F.row_number().over(in_order).alias("_n"), F.lead("started_at").over(in_order).alias("_next"))
    listed = products.where(F.col("product_id").isNotNull()).groupBy("brand", "sync_id", F.col("product_id").cast("string").alias("product_id")).agg(
        F.max(F.struct("fetched_at", "fetch_id", "position", *[blank_to(c).alias(c) for c in state])).alias("_last"))
    rows = listed.join(syncs, ["brand", "sync_id"]).select("brand", "product_id", "sync_id", "started_at", "_n", "_next", *[f"_last.{c}" for c in state])
    run = F.col("_n") - F.row_number().over(Window.partitionBy("brand", "product_id", *state).orderBy("_n"))
    periods = rows.withColumn("_run", run).groupBy("brand", "product_id", *state, "_run").agg(
        F.min(F.struct("_n", "sync_id", "started_at")).alias("_first"), F.max(F.struct("_n", "_next")).alias("_end"))
    return periods.select("brand", "product_id", F.col("_first.sync_id").alias("first_sync_id"), F.col("_first.started_at").alias("valid_from"),
                          F.col("_end._next").alias("valid_to"), *state)
