"""Not-modified revisits in web archives, resolved to the responses they stand for.

A crawler that gets "304 Not Modified" stores a revisit record without a body.
Such a record means the latest earlier full response of the same page. Captures
of one page are split into blocks of time: each block looks up within itself and
takes what the earlier blocks end with from a summary, so that even a page
captured without pause is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SECONDS = 6 * 3600

# Headers of a 304 that describe its own transfer, not the stored response.
NOT_MERGED = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "te", "trailer", "transfer-encoding", "upgrade"]


def canonical_url(url: Column) -> Column:
    """One form for addresses of the same page: no scheme, "www.", default port, fragment, tracking parameters or last slash; host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://|#.*$", "")
    bare = F.regexp_replace(bare, r"(?i)(?<=[?&])(utm_[^=&]*|fbclid|gclid)=[^&]*(&|$)", "")
    bare = F.regexp_replace(bare, r"[?&]+$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r"^www\.|:(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, r"^[^/?]*", ""), r"/+(?=$|\?)", ""))


def _by_lower_name(headers: Column) -> Column:
    """Headers by lower-case name, one entry for each."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))

    def entry(name: Column) -> Column:
        values = F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == name), lambda e: e["value"])
        return F.struct(name.alias("key"), F.when(F.size(values) == 1, values[0]).otherwise(F.array_join(F.array_sort(values), ", ")).alias("value"))

    return F.map_from_entries(F.transform(F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"]))), entry))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Find for each revisit the response it stands for.

    captures: record_id (bigint), url, captured_at (timestamp), is_revisit
    (boolean), headers (map of strings); further columns are ignored. Returns a
    row for each revisit: record_id, url, captured_at, response_id, outcome and
    headers.

    - `resolved`: the latest earlier full response agrees on every validator
      (ETag, ignoring its weak mark, and Last-Modified) that both have. headers
      are the response's, updated by those of the revisit that a 304 may change.
    - `changed`: a validator differs, so the body is not the one confirmed;
      response_id names the response, headers are the revisit's own.
    - `missing`: there is no earlier response, or url or time is null.

    Of several responses at one time the largest record_id counts. A response
    taken at the very time of the revisit is not earlier. Header names compare
    without case; the values of names that differ in case alone are sorted and joined by ", ".
    Repeated rows give repeated results.
    """
    rows = captures.select("record_id", "url", "captured_at", F.coalesce("is_revisit", F.lit(False)).alias("is_revisit"), _by_lower_name(F.col("headers")).alias("headers"))
    rows = rows.withColumn("page", canonical_url(F.col("url"))).withColumn("block", F.floor(F.unix_timestamp("captured_at") / BLOCK_SECONDS))
    known = rows.where("page is not null and captured_at is not null")
    response = F.when(~F.col("is_revisit"), F.struct("captured_at", F.col("record_id").alias("response_id"), F.col("headers").alias("response_headers")))

    ends = known.where("not is_revisit").groupBy("page", "block").agg(F.max_by(response, F.struct("captured_at", "record_id")).alias("ending"))
    blocks = known.where("is_revisit").select("page", "block").distinct().join(ends, ["page", "block"], "full")
    before = Window.partitionBy("page").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select("page", "block", F.last("ending", ignorenulls=True).over(before).alias("carried"))

    within = Window.partitionBy("page", "block").orderBy("captured_at", F.col("is_revisit").desc(), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = known.withColumn("own", F.last(response, ignorenulls=True).over(within)).where("is_revisit")
    found = found.join(carried, ["page", "block"], "left").withColumn("response", F.coalesce("own", "carried"))
    lost = rows.where("is_revisit and (page is null or captured_at is null)")
    found = found.select("record_id", "url", "captured_at", "headers", "response.response_id", "response.response_headers")
    found = found.unionByName(lost.select("record_id", "url", "captured_at", "headers"), allowMissingColumns=True)

    def agrees(name: str) -> Column:
        mine, theirs = (F.regexp_replace(F.trim(F.try_element_at(F.col(c), F.lit(name))), r"^W/", "") for c in ("headers", "response_headers"))
        return F.coalesce(mine == theirs, F.lit(True))

    outcome = F.when(F.col("response_id").isNull(), "missing").when(agrees("etag") & agrees("last-modified"), "resolved").otherwise("changed")
    updates = F.map_filter("headers", lambda k, v: ~k.isin(NOT_MERGED))
    kept = F.map_filter("response_headers", lambda k, v: ~F.map_contains_key(updates, k))
    merged = F.when(F.col("outcome") == "resolved", F.map_concat(kept, updates)).otherwise(F.col("headers"))
    return found.withColumn("outcome", outcome).select("record_id", "url", "captured_at", "response_id", "outcome", merged.alias("headers"))
