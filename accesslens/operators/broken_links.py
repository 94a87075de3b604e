"""URLs that visitors ask for in vain: where they come from and what they may have meant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions import is_success, resource_type
from accesslens.operators.navigation import PAGE_TYPES

_EPOCH = "1970-01-01 00:00:00"
NOT_FOUND = 404


def broken_link_sources(df: DataFrame, within_seconds: int = 30 * 60) -> DataFrame:
    """The pages before requests for missing URLs: ``missing_url``, ``from_url``, ``misses``, ``distinct_hosts``.

    A miss (status 404) comes from the page that its host saw last, at most
    ``within_seconds`` before; of several pages in one second, from the first by
    URL.  ``from_url`` is NULL where there is none.  Requests without a time are
    left out.

    Hosts are cut into time ranges as long as ``within_seconds``, so the page
    lies in the range of the miss or is the last one of the range before, and a
    busy host is spread over many tasks.
    """
    miss = F.col("response") == NOT_FOUND
    seen = F.col("response").isin(200, 304) & resource_type("url").isin(*PAGE_TYPES)
    at = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), F.col("datetime"))
    events = (
        df.where(F.col("datetime").isNotNull() & (miss | seen))
        .groupBy("host", F.floor(at / within_seconds).alias("range"), at.alias("at"), F.when(miss, F.col("url")).alias("missing_url"))
        .agg(F.min(F.when(seen, F.col("url"))).alias("page"), F.count("*").alias("misses"))
    )
    page = F.when(F.col("page").isNotNull(), F.struct("at", "page"))
    so_far = Window.partitionBy("host", "range").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    misses = events.withColumn("latest", F.max(page).over(so_far)).where(F.col("missing_url").isNotNull())
    before = events.groupBy("host", (F.col("range") + 1).alias("range")).agg(F.max(page).alias("before"))
    near = F.when(F.col("at") - F.col("before.at") <= within_seconds, F.col("before.page"))
    return (
        misses.drop("page")
        .join(before, ["host", "range"], "left")
        .groupBy("missing_url", F.coalesce("latest.page", near).alias("from_url"), "host")
        .agg(F.sum("misses").alias("misses"))
        .groupBy("missing_url", "from_url")
        .agg(F.sum("misses").alias("misses"), F.count("*").alias("distinct_hosts"))
    )


# Standard SQL statement of broken_link_sources over a view named clean_log
# (DuckDB), which joins each miss to the latest page before it.
BROKEN_LINK_SOURCES_SQL = """
WITH pages AS (
  SELECT host, datetime, min(url) AS url FROM clean_log
  WHERE datetime IS NOT NULL AND response IN (200, 304) AND contains(url, '.htm')
    AND NOT (contains(url, '.gif') OR contains(url, '.jpg') OR contains(url, '.jpeg'))
  GROUP BY host, datetime),
misses AS (SELECT host, datetime, url FROM clean_log WHERE datetime IS NOT NULL AND response = 404)
SELECT m.url AS missing_url,
       CASE WHEN date_diff('second', p.datetime, m.datetime) <= 1800 THEN p.url END AS from_url,
       CAST(count(*) AS BIGINT) AS misses, CAST(count(DISTINCT m.host) AS BIGINT) AS distinct_hosts
FROM misses m ASOF LEFT JOIN pages p ON m.host = p.host AND m.datetime >= p.datetime
GROUP BY 1, 2
"""


def _shifts(edits: int) -> list[tuple[int, int, int]]:
    """Where a part of one text can lie in another that is at most ``edits`` edits away.

    Of ``edits + 1`` parts one is left whole.  Each entry is the difference in
    length, the number of the part and how far it has moved: no further than the
    edits before it allow, nor those after it.
    """
    return [
        (longer, part, shift)
        for longer in range(-edits, edits + 1)
        for part in range(edits + 1)
        for shift in range(max(-part, longer - edits + part), min(part, longer + edits - part) + 1)
    ]


def redirect_suggestions(df: DataFrame, most_edits: int = 3) -> DataFrame:
    """For each path that is always missing the working path most like it.

    Returns ``missing_path``, ``misses``, ``suggested_path`` and ``distance``. A
    path is a URL without its query.  It is missing if it has a response 404 and
    none from 200 to 399, and works if it has one from 200 to 299.  ``distance``
    counts the characters to insert, delete or replace, upper and lower case
    being equal.  Of several working paths at the smallest distance the one with
    most successes is suggested; beyond ``most_edits`` none is.

    Working paths are cut into ``most_edits + 1`` parts.  One of them occurs
    unchanged in every path near enough, so only paths that share a part at a
    fitting place are compared.
    """
    parts = most_edits + 1
    response = F.col("response")
    paths = df.groupBy(F.substring_index("url", "?", 1).alias("path")).agg(
        F.count_if(response == NOT_FOUND).alias("misses"),
        F.count_if(response.between(200, 399)).alias("found"),
        F.count_if(is_success("response")).alias("successes"),
    )
    missing = paths.where("misses > 0 AND found = 0").select(F.col("path").alias("missing_path"), "misses")

    def start(part, length):
        return F.floor(part * length / parts).cast("int")

    def key(text, at, length, part):
        size = start(part + 1, length) - start(part, length)
        return F.struct(length.alias("length"), part.alias("part"), F.substr(text, at + 1, size).alias("text"))

    name, length, part = F.lower("path"), F.char_length(F.lower("path")), F.col("part")
    works = (
        paths.where("successes > 0")
        .select("path", "successes", F.explode(F.array(*map(F.lit, range(parts)))).alias("part"))
        .select("path", "successes", key(name, start(part, length), length, part).alias("key"))
    )
    places = F.array(*(F.struct(*(F.lit(v).alias(k) for k, v in zip(("longer", "part", "shift"), s))) for s in _shifts(most_edits)))
    name, length = F.lower("missing_path"), F.char_length(F.lower("missing_path")) - F.col("longer")
    at = start(part, length) + F.col("shift")
    asked = (
        missing.select("missing_path", F.inline(places))
        .where((length >= 0) & (at >= 0) & (at + start(part + 1, length) - start(part, length) <= F.char_length(name)))
        .select("missing_path", key(name, at, length, part).alias("key"))
    )
    distance = F.levenshtein(F.lower("missing_path"), F.lower("path"), most_edits)
    best = (
        asked.join(works, "key")
        .select("missing_path", F.struct(distance.alias("distance"), -F.col("successes"), "path").alias("found"))
        .where("found.distance >= 0")
        .groupBy("missing_path")
        .agg(F.min("found").alias("best"))
    )
    return missing.join(best, "missing_path", "left").select(
        "missing_path", "misses", F.col("best.path").alias("suggested_path"), F.col("best.distance").alias("distance")
    )
