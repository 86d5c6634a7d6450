"""Feed snapshots: scan, classify and unnest into one row per feature.

A snapshot is one landed fetch of the active-alert feed, with the response
body as text. The body is parsed once into a variant (strict JSON; a truncated
or HTML body gives null) and, for the features list, once into the raw JSON
text of each element, which keeps numbers as written for flattening and the
content hash.

Identical repeated snapshot rows are removed without shuffling bodies: only
``(snapshot_id, file, row)`` tags are aggregated to find the extra copies, whose
tags are broadcast and anti-joined away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.functions.json_text import element_content_ids, element_texts
from alertlake.session import pin_utc
from alertlake.sources.tables import FEED_SNAPSHOTS, table_path

COPY_TAG = "_copy_tag"
SNAPSHOT_COLUMNS = [f.name for f in FEED_SNAPSHOTS.fields]
SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]

JSON_WS_OBJECT = r"^[ \t\n\r]*\{"


def vpath(*keys: str) -> str:
    """A variant path addressing nested object keys, quoting each key."""
    return "$" + "".join("['" + k.replace("'", "\\'") + "']" for k in keys)


def vget(v: Column, *keys: str, as_type: str = "variant") -> Column:
    return F.try_variant_get(v, vpath(*keys), as_type)


# First letters of a variant's schema string and the JSON kind they name.
KIND_PREFIXES = {
    "OBJ": "object", "ARR": "array", "VOI": "null", "STR": "string", "BOO": "boolean",
    "BIG": "number", "DEC": "number", "DOU": "number", "FLO": "number",
}


def vkind(v: Column) -> Column:
    """Coarse JSON kind of a variant: object, array, null, string, number,
    boolean; SQL null when absent.

    The schema walks the whole value, so it is computed once and looked up, never
    tested branch by branch. Of values that may be large, ask ``is_object`` or ``is_array``."""
    prefixes = F.create_map(*[F.lit(x) for kv in KIND_PREFIXES.items() for x in kv])
    return F.element_at(prefixes, F.substring(F.schema_of_variant(v), 1, 3))


def is_object(v: Column, *keys: str) -> Column:
    """Whether the value at ``keys`` is an object, told without reading its fields."""
    return F.try_variant_get(v, vpath(*keys), "struct<>").isNotNull()


def is_array(v: Column, *keys: str) -> Column:
    """Whether the value at ``keys`` is an array, told without reading its elements."""
    return F.try_variant_get(v, vpath(*keys), "array<struct<>>").isNotNull()


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Declared-schema scan of ``feed_snapshots`` with a copy tag per row."""
    pin_utc(spark)
    # of a key that an object repeats, the last value counts
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    df = spark.read.schema(FEED_SNAPSHOTS).parquet(table_path(data_dir, "feed_snapshots"))
    df = df.select(*SNAPSHOT_COLUMNS, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")).alias(COPY_TAG))
    return spread(spark, df)


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Parsing is the heavy step; a few large files would leave cores idle,
    so spread the rows when the scan yields fewer splits than cores."""
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def distinct_snapshots(df: DataFrame) -> DataFrame:
    """One row per snapshot_id: rows sharing a snapshot_id are copies."""
    if COPY_TAG not in df.columns:
        return df.dropDuplicates(["snapshot_id"])
    tags = df.select("snapshot_id", COPY_TAG)
    keep = tags.groupBy("snapshot_id").agg(F.min(COPY_TAG).alias("_keep"))
    extra = (
        tags.join(keep, "snapshot_id")
        .where(F.col(COPY_TAG) != F.col("_keep"))
        .select("snapshot_id", COPY_TAG)
    )
    # Without the hint every body would be shuffled to be compared with a few tags.
    return df.join(F.broadcast(extra), ["snapshot_id", COPY_TAG], "left_anti")


def classify_snapshots(df: DataFrame) -> DataFrame:
    """Adds ``doc`` (variant), ``ok``, ``features`` (variant), ``features_kind``
    and ``n_features``. A bad snapshot is classified, never fatal."""
    doc = F.when(F.col("body").rlike(JSON_WS_OBJECT), F.try_parse_json("body"))
    out = df.withColumn("doc", doc)
    ok = (F.col("http_status") == 200) & F.col("doc").isNotNull()
    feats = vget(F.col("doc"), "features")
    kind = (
        F.when(~F.col("ok"), F.lit(None).cast("string"))
        .when(F.col("features").isNull(), F.lit("missing"))
        .when(F.is_variant_null(F.col("features")), F.lit("null"))
        .when(is_array(F.col("doc"), "features"), F.lit("list"))
        .otherwise(F.lit("other"))
    )
    out = out.withColumn("ok", ok).withColumn("features", F.when(F.col("ok"), feats))
    out = out.withColumn("features_kind", kind)
    items = F.try_variant_get(F.col("doc"), vpath("features"), "array<struct<>>")
    return out.withColumn("n_features", F.when(F.col("ok") & items.isNotNull(), F.size(items)).cast("int"))


def snapshot_rejection(df: DataFrame) -> Column:
    """Reason a classified snapshot is rejected, or null for a good one."""
    return (
        F.when(F.col("http_status") != 200, F.lit("snapshot_status"))
        .when(~F.col("ok"), F.lit("snapshot_unparseable"))
    )


def lacks_id(feature: Column) -> Column:
    """Whether a feature's ``properties.id`` is absent, empty or no scalar."""
    kind = vkind(vget(feature, "properties", "id"))
    text = F.when(kind.isin("string", "number", "boolean"), vget(feature, "properties", "id", as_type="string"))
    return F.coalesce(text, F.lit("")) == ""


def is_valid(feature: Column) -> Column:
    """Whether a feature is an object whose ``properties`` is an object or absent."""
    return is_object(feature) & (is_object(feature, "properties") | vget(feature, "properties").isNull())


def unnest_features(classified: DataFrame, limit: int | None = None, keep: list[str] | None = None, exact: bool = False) -> DataFrame:
    """One row per element of each ok snapshot's features list, in feed order.

    Columns: the snapshot columns in ``keep`` plus ``pos`` (0-based),
    ``feature`` (variant), ``raw`` (the element's JSON text; numbers as
    written), ``is_object``, ``props`` (variant), ``props_kind`` and
    ``valid`` (an object whose properties is an object or absent).

    ``limit`` keeps only the first ``limit`` elements of each snapshot; 0 or
    None means all, and a negative limit is refused. ``content_id`` has the
    content id of each element without an id, taken from its text with numbers as
    written. With ``exact`` a column ``text`` has that text for every element
    instead, for jobs that flatten alerts. Both cost a pass of the body through Arrow.
    """
    if limit is not None and limit < 0:
        raise ValueError("limit must be None, 0 or positive")
    keep = keep if keep is not None else ["snapshot_id", "feed", "fetched_at", "landed_at"]
    # Snapshots without a list have null items and give no row. A filter would be moved
    # ahead of the parser, which would then parse every body again for each condition.
    # Items come straight from the document: a column with the list would copy it.
    items = F.try_variant_get(F.col("doc"), vpath("features"), "array<variant>")
    lists = classified.select(*keep, "body", F.when(F.col("ok"), items).alias("_items"))
    raw_list = F.from_json(F.col("body"), "struct<features: array<string>>").getField("features")
    if exact:
        # Pair each element's texts with its parsed value before exploding, so
        # every output row carries only its own element, never the whole list.
        pairs = F.zip_with("_items", raw_list, lambda v, r: F.struct(v.alias("v"), r.alias("r")))
        pairs = F.zip_with(pairs, element_texts("body"), lambda p, t: F.struct(p["v"].alias("v"), p["r"].alias("r"), t.alias("t")))
        exploded = lists.select(*keep, F.posexplode_outer(pairs).alias("pos", "_pair")).where("pos is not null")
        exploded = exploded.select(*keep, "pos", F.col("_pair.v").alias("feature"), F.col("_pair.r").alias("_raw"), F.col("_pair.t").alias("text"))
    else:
        # Columns of their own, so that jobs which use no ids run no Python and
        # those which use no texts cut none out.
        ids = element_content_ids("body", F.transform("_items", lacks_id))
        exploded = lists.select(*keep, "_items", raw_list.alias("_raws"), ids.alias("_ids"))
        exploded = exploded.select(*keep, "_raws", "_ids", F.posexplode_outer("_items").alias("pos", "feature")).where("pos is not null")
        exploded = exploded.select(*keep, "pos", "feature", F.get("_raws", F.col("pos")).alias("_raw"), F.get("_ids", F.col("pos")).alias("content_id"))
    keep = [*keep, "text" if exact else "content_id"]
    if limit:
        exploded = exploded.where(F.col("pos") < limit)
    feature, props = F.col("feature"), vget(F.col("feature"), "properties")
    props_kind = F.when(is_object(feature, "properties"), F.lit("object")).when(props.isNull(), F.lit("absent")).otherwise(vkind(props))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        "feature",
        F.when(is_object(feature) | is_array(feature), F.col("_raw")).otherwise(F.to_json(feature)).alias("raw"),
        is_object(feature).alias("is_object"),
        props.alias("props"),
        F.when(is_object(feature), props_kind).alias("props_kind"),
        is_valid(feature).alias("valid"),
    )


def feature_rejection() -> Column:
    """Reason an unnested element is rejected, or null for a valid feature."""
    return (
        F.when(~F.col("is_object"), F.lit("feature_not_object"))
        .when(F.col("props_kind") == "null", F.lit("properties_null"))
        .when(~F.col("props_kind").isin("object", "absent"), F.lit("properties_not_object"))
    )


def prop(name: str, as_type: str = "string") -> Column:
    """A property of the current feature; null when absent or not of that type.
    It is read from the feature, since a column with all properties would copy them."""
    return vget(F.col("feature"), "properties", name, as_type=as_type)


def prop_string(name: str) -> Column:
    """A property only when it is a JSON string (numbers etc. give null)."""
    return F.when(vkind(prop(name, "variant")) == "string", prop(name))


def prop_text(name: str) -> Column:
    """A property as text: strings as they are, numbers in decimal, JSON
    null as SQL null."""
    return F.when(vkind(prop(name, "variant")).isin("string", "number", "boolean"), prop(name))
