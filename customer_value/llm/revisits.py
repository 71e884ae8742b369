"""Resolve not-modified records of web archives to the response they refer to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from customer_value.session import default_parallelism, reliable_checkpoint

#: Header fields that a 304 response may bring up to date.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """One form for addresses that fetch the same page.

    Scheme and host in lower case, no default port or fragment, and ``/`` for an empty path.
    Paths and queries stay as they are: ``/a`` and ``/a/`` can be different pages.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    head = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)?", 0))
    tail = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    head = F.regexp_replace(F.regexp_replace(head, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(head, F.when((head != "") & ~tail.startswith("/"), "/").otherwise(""), tail)


def _plain_tag(tag: Column) -> Column:
    return F.regexp_replace(tag, "^W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join every revisit with the latest earlier full response of its canonical URL.

    ``records`` has ``record_id``, ``url``, ``at`` (timestamp), ``status``, ``etag``,
    ``last_modified``, ``digest`` and ``headers`` (a map with lower-case names). Status 304 is a
    revisit, 200 a full response; others are ignored.

    All records are sorted by address and time over the whole cluster, so an address with a
    large part of them spreads over many tasks. Each task looks back within its own range,
    and a table with one row for each address and range carries the last response on.

    Returns one row for each revisit: ``record_id``, ``url`` (canonical), ``at``, ``response_id``,
    ``outcome`` and ``headers``. ``outcome`` is ``resolved``, ``changed`` (a validator differs),
    ``unproven`` (no validator in common) or ``missing`` (no earlier response; also for null
    addresses and times). ``headers`` are those of the response, brought up to date by the
    permitted ones of the revisit, and null unless resolved.
    """
    full = F.when((F.col("status") == 200) & F.col("at").isNotNull() & F.col("url").isNotNull(), F.struct("record_id", "etag", "last_modified", "digest", "headers"))
    rows = records.where("status in (200, 304)").withColumn("url", canonical_url(F.col("url"))).withColumn("response", full)
    # At equal times a revisit comes first: only earlier responses count.
    order = ["at", "status_order", "record_id"]
    rows = rows.withColumn("status_order", (F.col("status") == 200).cast("int"))
    parts = default_parallelism(records.sparkSession)
    rows = reliable_checkpoint(rows.repartitionByRange(parts, "url", *order).withColumn("part", F.spark_partition_id()))
    near = F.last("response", ignorenulls=True).over(Window.partitionBy("url", "part").orderBy(*order))
    ends = rows.where("response is not null").groupBy("url", "part").agg(
        F.max_by("response", F.struct("at", "record_id")).alias("response"))
    spans = rows.select("url", "part").distinct().join(ends, ["url", "part"], "left")
    before = Window.partitionBy("url").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("url", "part", F.last("response", ignorenulls=True).over(before).alias("carried"))
    found = (rows.withColumn("near", near).where("status = 304").join(carried, ["url", "part"], "left")
             .withColumn("of", F.when(F.col("at").isNotNull(), F.coalesce("near", "carried"))))
    checks = [_plain_tag(F.col("etag")) == _plain_tag(F.col("of.etag")), F.col("digest") == F.col("of.digest"),
              F.col("last_modified") == F.col("of.last_modified")]
    same = F.least(*checks)  # false if any validator that both have differs
    outcome = (F.when(F.col("of").isNull(), "missing").when(same, "resolved").when(~same, "changed").otherwise("unproven"))
    fresh = F.map_filter(F.coalesce("headers", F.create_map().cast("map<string,string>")), lambda k, v: k.isin(*PERMITTED))
    merged = F.map_zip_with("of.headers", fresh, lambda k, old, new: F.coalesce(new, old))
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "at", F.col("of.record_id").alias("response_id"), "outcome",
        F.when(F.col("outcome") == "resolved", merged).alias("headers"))
